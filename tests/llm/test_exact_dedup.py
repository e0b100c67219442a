"""Exact copies against a plain dictionary of texts."""

import hashlib
import random
import re

import numpy as np
import pandas as pd

from tagsift.llm import exact_dedup


def plain(rows):
    texts = {i: re.sub("[\x20\x09-\x0d]+", " ", text or "") for i, text in rows}
    groups = {}
    for i, text in texts.items():
        groups.setdefault(text, []).append(i)
    return sorted((i, min(groups[t]), len(groups[t]), i == min(groups[t]), hashlib.sha256(t.encode()).hexdigest()) for i, t in texts.items())


def test_matches_plain_groups(spark, monkeypatch):
    monkeypatch.setattr(exact_dedup, "SHARD_DIGESTS", 40)
    monkeypatch.setattr(exact_dedup, "HOT_SHARE", 0.05)
    rng = random.Random(6)
    texts = [None, "", " ", "\n\t ", "a b", "a \n b", " a b", "a b ", "a b", "a\x1fb", "é" * 50_000]
    rows = [(i, rng.choice(texts) if i % 3 else f"text {rng.randrange(300)}") for i in range(900)]
    rows = [(2**62 - i, text) for i, text in rows]
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in rows], "doc_id long, text string, digest string, keep_id int")
    assert sorted(map(tuple, exact_dedup.mark_copies(docs.repartition(5)).collect())) == plain(rows)


def test_missing_ids_repeated_rows_and_empty_tables(spark):
    docs = spark.createDataFrame([(None, "a"), (None, "a"), (1, "b"), (None, "b"), (1, "b")], "doc_id long, text string")
    found = sorted(((r.doc_id, r.keep_id, r.group_size, r.kept) for r in exact_dedup.mark_copies(docs).collect()), key=str)
    assert found == [(1, 1, 3, True), (1, 1, 3, True), (None, 1, 3, False), (None, None, 2, True), (None, None, 2, True)]
    assert exact_dedup.mark_copies(docs.where("false")).count() == 0


def test_hash_is_perfect_and_minimal():
    for n in (1, 2, 1000):
        digests = pd.Series([hashlib.sha256(str(i).encode()).digest() for i in range(n)])
        levels, slots = exact_dedup.perfect_hash(digests)
        assert sorted(slots) == list(range(n)) and (exact_dedup.slots_of(digests, levels) == slots).all()
        others = pd.Series([hashlib.sha256(f"x{i}".encode()).digest() for i in range(1000)])
        assert np.isin(exact_dedup.slots_of(others, levels), range(-1, n)).all()
