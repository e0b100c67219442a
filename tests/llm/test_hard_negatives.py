"""Mined negatives against a full ranking of all rows."""

import math

import numpy as np

from tagsift.llm import hard_negatives


def plain(rows, is_anchor):
    usable = {
        i: (label, [math.floor(256 * x) for x in vector])
        for i, vector, label in rows
        if label is not None and vector is not None and all(x is not None and math.isfinite(x) for x in vector)
    }
    found = []
    for anchor in filter(is_anchor, usable):
        label, vector = usable[anchor]
        scores = sorted((-sum(x * y for x, y in zip(vector, v)), i, other) for i, (other, v) in usable.items() if i != anchor)
        for p, positive, _ in [s for s in scores if s[2] == label][:5]:
            window = [(n, i) for n, i, other in scores if other != label and 80 * -p <= 100 * -n <= 100 * -p]
            found += [(anchor, positive, rank, i, -p, -n) for rank, (n, i) in enumerate(window[:5], 1)]
    return sorted(found)


def test_matches_full_ranking(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "GROUP_ANCHORS", 7)
    monkeypatch.setattr(hard_negatives.column_blocks, "__defaults__", (60,))
    rng = np.random.default_rng(8)
    centres = rng.standard_normal((4, 20))
    vectors = np.float32(centres[rng.integers(0, 4, 500)] + 0.4 * rng.standard_normal((500, 20)))
    rows = [(i, v.tolist(), int(rng.integers(0, 3))) for i, v in enumerate(vectors)]
    rows += [(500 + i, rows[i][1], (rows[i][2] + i) % 3) for i in range(100)]
    rows += [(600, None, 1), (620, [], 1), (640, [float("nan")] * 20, 1), (660, [1.0, None], 1), (680, [0.0] * 20, 2), (700, rows[0][1], None), (720, [float("inf")], 1), (740, [2.0, -1.0], 2)]
    table = spark.createDataFrame([(*row, 1) for row in rows], "vec_id long, embedding array<float>, label int, block int")
    found = hard_negatives.mine_hard_negatives(table, table.vec_id % 20 == 0)
    expected = plain(rows, lambda i: i % 20 == 0)
    assert len(expected) > 200 and sorted(map(tuple, found.collect())) == expected


def test_empty_table(spark):
    table = spark.createDataFrame([], "vec_id long, embedding array<float>, label int")
    assert hard_negatives.mine_hard_negatives(table, table.vec_id >= 0).count() == 0
