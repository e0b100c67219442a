"""Personal data in forms that the patterns do not cover."""

from pyspark.sql import functions as F

from tagsift.llm import personal_data


def test_written_out_addresses_are_found(spark):
    # Addresses and numbers made up for the test.
    written = ["ann(at)site.org", "ann[at]site[dot]org", "ann.lee (at) site (dot) org", "bob_7 [at] mail.example [dot] com"]
    clean = ["on 2024-01-05 we met", "id 1234567890 is new", "5f1234567890ab", "4111111111111112", "look (at) this", "12.000.000.000"]
    texts = [f"mail {w}, please" for w in written] + clean
    for more in ([], [f"write to user{i}@mail{i % 7}.example.com" for i in range(50)]):
        docs = spark.createDataFrame(list(enumerate(texts + more)), "doc_id long, text string")
        found = {r.doc_id: [(s.kind, s.value) for s in r.added] for r in personal_data.find_personal_data(docs).collect()}
        assert [found[i] for i in range(len(texts))] == [[("email", w)] for w in written] + [[] for _ in clean]


def test_every_known_proposal_is_learned_from(spark):
    # Addresses made up for the test.
    address = F.concat(F.lit("user"), F.col("id"), F.lit("@mail.example"))
    known = spark.range(30_000).select(F.lit("email").alias("kind"), address.alias("value"), F.lit("").alias("before"), F.lit(1.0).alias("label"))
    cases = personal_data._cases(known, 30_000)
    # Each address is learned from in four forms.
    assert cases.where("label = 1 and at = 1 and digits > 0 and brackets = 0").agg(F.sum("weight")).first()[0] >= 30_000
    assert cases.agg(F.sum("weight")).first()[0] >= 4 * 30_000
