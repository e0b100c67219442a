"""Web archives of pages that lack an id."""

import hashlib

from tagsift.llm import warc


def test_pages_without_ids_return_with_all_others(spark):
    big = 2**53 + 1
    pages = [(1, "one"), (None, "two"), (big, "three"), (None, "y" * 200), (5, "y" * 200), (-6, "six"), (None, None)]
    rows = spark.createDataFrame([(i, None, p) for i, p in pages], "page_id long, url string, html string").coalesce(1)
    found = [(r.page_id, r.payload_digest) for r in warc.archive_round_trip(rows).collect()]
    wanted = [(i, hashlib.sha256((p or "").encode()).hexdigest()) for i, p in pages]
    assert sorted(found, key=str) == sorted(wanted, key=str)
