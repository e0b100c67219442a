"""Secrets in documents that lack an id."""

from tagsift.llm import secret_scan


def test_texts_of_documents_without_ids_are_scanned(spark):
    # Credentials made up for the test.
    texts = [(None, "secret: abcdefghij"), (None, "AKIA" + "A" * 12), (None, "nothing"), (7, "token=abcdefghij")]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    found = [(r.doc_id, [s.kind for s in r.spans]) for r in secret_scan.scan_versions(docs).collect()]
    assert sorted(found, key=str) == sorted([(None, ["assign"]), (None, ["access"]), (None, []), (7, ["assign"])], key=str)
