"""Edited fingerprints of documents with hashed, repeated and missing ids, against plain Python."""

import hashlib
import random

from tagsift.llm import winnowing


def plain(rows):
    ordered = sorted(((i, text or "") for i, text in rows), key=lambda r: (r[0] is None, -(r[0] or 0), r[1]))
    found = []
    for n, (i, text) in enumerate(ordered):
        after, cut = ordered[(n + 1) % len(ordered)][1], len(text) // 3
        edited = text[: len(text) - cut] + after[:cut]
        likeness = winnowing.likeness(*(winnowing.winnow(t)[0] for t in (text, edited)))
        found.append((str(i), len(text), hashlib.sha256(edited.encode()).hexdigest(), round(likeness, 9)))
    return sorted(found)


def check(spark, rows):
    table = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    found = winnowing.edited_fingerprints(table).collect()
    assert sorted((str(r.doc_id), r.n_chars, r.edited_sha256, round(r.near_edited, 9)) for r in found) == plain(rows)


def test_no_document_is_lost(spark):
    rng = random.Random(12)
    text = lambda: " ".join(rng.choices(["sun", "moon", "é", "river"], k=rng.randrange(60)))
    hashed = [(rng.randrange(-(2**63), 2**63), text()) for _ in range(300)]
    check(spark, hashed)
    check(spark, hashed + hashed[:5] + [(None, text()) for _ in range(4)] + [(hashed[0][0], None)])
    check(spark, [(None, "one"), (None, "two three four"), (None, None)])
    check(spark, [(7, "one two three")])
