"""Near-duplicate vectors by a forest of random projection trees.

Each tree splits the vectors at the median of a random projection, again and again, and vectors close
to a split go to both sides, so that near vectors seldom part. All vectors in a leaf
are compared exactly. A pair that shares several leaves is counted in the first
of them only, which gives exact counts without listing pairs, and each task passes on
no more links than it takes to connect what it has found.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagsift.operators.components import components
from tagsift.sources.workspace import checkpointed

MIN_COSINE = 0.95
TREES = 5
# Vectors the trees are fitted on; all vectors are indexed.
SAMPLE_ROWS = 20_000
# Vectors a leaf should hold, and sampled vectors it must have been fitted on.
LEAF_ROWS = 1_500
LEAF_SAMPLE = 8
# Half the width, in standard deviations of a near pair's difference, of the band that goes to both sides.
SPILL = 1.0
# Larger leaves are compared in blocks of this size, every block with every other.
BLOCK_ROWS = 3_000


def fit_forest(sample: np.ndarray, leaves: int, trees: int = TREES, min_cosine: float = MIN_COSINE) -> list:
    """Trees as nested ``(direction, median, below, above)``; a leaf is its number."""
    rng = np.random.default_rng(7)
    number = iter(range(2**62))

    def grow(rows: np.ndarray, depth: int):
        if depth == 0 or len(rows) < 2 * LEAF_SAMPLE:
            return next(number)
        direction = rng.standard_normal(sample.shape[1])
        direction /= np.linalg.norm(direction)
        at = rows @ direction
        median = float(np.median(at))
        if (at > median).sum() < LEAF_SAMPLE:  # copies of one vector do not split
            return next(number)
        return direction, median, grow(rows[at <= median], depth - 1), grow(rows[at > median], depth - 1)

    depth = max(0, int(np.ceil(np.log2(max(leaves, 1)))))
    return [grow(sample, depth) for _ in range(trees)]


def leaves_of(vectors: np.ndarray, forest: list, min_cosine: float = MIN_COSINE) -> list[list[int]]:
    """The leaves of each vector, in ascending order."""
    # A near pair differs by this much along a random direction, as a standard deviation.
    band = SPILL * np.sqrt(2 * (1 - min_cosine) / vectors.shape[1]) / 2
    found: list[list[int]] = [[] for _ in vectors]

    def drop(node, rows: np.ndarray) -> None:
        if not len(rows):
            return
        if isinstance(node, int):
            for row in rows.tolist():
                found[row].append(node)
            return
        direction, median, below, above = node
        at = vectors[rows] @ direction
        drop(below, rows[at <= median + band])
        drop(above, rows[at > median - band])

    for tree in forest:
        drop(tree, np.arange(len(vectors)))
    return [sorted(leaves) for leaves in found]


def _spanning(a: np.ndarray, b: np.ndarray, n: int) -> list[tuple[int, int]]:
    """Links that connect ``n`` rows as the given ones do: each row with the first it is connected to."""
    label = np.arange(n)
    while True:
        least = label.copy()
        np.minimum.at(least, a, label[b])
        np.minimum.at(least, b, label[a])
        least = least[least]
        if (least == label).all():
            return [(int(top), row) for row, top in enumerate(label.tolist()) if top != row]
        label = least


def compare_leaf(block: pd.DataFrame, min_cosine: float) -> pd.DataFrame:
    """Of the vectors in two blocks of a leaf (or one): links counted per vector, and spanning links.

    Only pairs across the blocks count, and only those that share no earlier leaf.
    """
    block = block.drop_duplicates(["vec_id", "side"]).sort_values(["side", "vec_id"], ignore_index=True)
    leaf, ids, copies = int(block["leaf"].iloc[0]), block["vec_id"].to_numpy(), block["copies"].to_numpy()
    vectors = np.array(block["vector"].tolist(), np.float64)
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    earlier = [[x for x in leaves if x < leaf] for leaves in block["leaves"]]
    columns = {x: i for i, x in enumerate(sorted({x for leaves in earlier for x in leaves}))}
    shared = np.zeros((len(ids), max(len(columns), 1)), np.float32)
    for row, leaves in enumerate(earlier):
        shared[row, [columns[x] for x in leaves]] = 1
    sides = block["side"].to_numpy()
    one = len(np.unique(sides)) == 1 and not block["crossed"].iloc[0]
    right = 0 if one else int((sides == 0).sum())
    left = len(ids) if one else right
    links, a, b = np.zeros(len(ids), np.int64), [], []
    for start in range(0, left, 512):
        stop = min(start + 512, left)
        near = vectors[start:stop] @ vectors[right:].T >= min_cosine
        near &= shared[start:stop] @ shared[right:].T == 0
        if one:
            near &= np.arange(start, stop)[:, None] < np.arange(len(ids))[None, :]
        i, j = np.nonzero(near)
        i, j = i + start, j + right
        np.add.at(links, i, copies[j])
        np.add.at(links, j, copies[i])
        keep = _spanning(i, j, len(ids))
        a += [x for x, _ in keep]
        b += [y for _, y in keep]
    if a:
        keep = _spanning(np.array(a), np.array(b), len(ids))
        a, b = [x for x, _ in keep], [y for _, y in keep]
    counted = np.flatnonzero(links)
    none = np.full(len(counted), -1)
    return pd.DataFrame(
        {
            "a": np.concatenate([ids[counted], ids[np.array(a, int)]]),
            "b": np.concatenate([none, ids[np.array(b, int)]]),
            "links": np.concatenate([links[counted], np.zeros(len(a), int)]),
        }
    )


def near_vectors(
    rows: DataFrame, min_cosine: float = MIN_COSINE, trees: int = TREES, leaf_rows: int = LEAF_ROWS
) -> DataFrame:
    """``vec_id, n_links, component_id, kept`` for every row of ``rows`` (``vec_id, embedding``).

    Two vectors are linked where their cosine, in double precision, is ``min_cosine`` or more.
    ``n_links`` counts a vector's links, ``component_id`` is the smallest id that links lead to, and
    ``kept`` marks the rows that are their component's smallest. Vectors that are null, empty or zero, or that hold a
    null or non-finite component, have no links. Equal vectors are compared once and counted as
    often as they occur. Vectors must have one length; rows that repeat an id count as further copies.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = F.coalesce(finite & F.exists("embedding", lambda x: x != 0), F.lit(False))
    held = rows.select("vec_id", F.when(usable, F.transform("embedding", lambda x: x.cast("double"))).alias("vector"))
    classes = checkpointed(
        held.where("vector is not null").groupBy("vector").agg(F.min("vec_id").alias("first"), F.count("*").alias("copies"))
    )
    n = classes.count()
    share = F.pmod(F.xxhash64("vector"), F.lit(1_000_000)) / 1_000_000
    sample = classes.where(share < SAMPLE_ROWS / max(n, 1)).select("vector").orderBy("vector").toPandas()
    if not len(sample):  # few vectors: any will do
        sample = classes.select("vector").orderBy("vector").limit(2 * LEAF_SAMPLE).toPandas()
    if not len(sample):
        return held.select(
            "vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept")
        )
    units = np.array(sample["vector"].tolist())
    units /= np.linalg.norm(units, axis=1, keepdims=True)
    forest = fit_forest(units, -(-n // leaf_rows), trees, min_cosine)

    def index(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            vectors = np.array(batch["vector"].tolist())
            vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
            yield batch.assign(leaves=leaves_of(vectors, forest, min_cosine))

    indexed = checkpointed(
        classes.select(F.col("first").alias("vec_id"), "copies", "vector").mapInPandas(
            index, "vec_id long, copies long, vector array<double>, leaves array<long>"
        )
    )
    placed = indexed.select("*", F.explode("leaves").alias("leaf"))
    # One row per leaf: their number is bounded by the sample's size.
    blocks = placed.groupBy("leaf").agg(F.ceil(F.count("*") / BLOCK_ROWS).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("vec_id"), F.col("blocks")).cast("int")
    meetings = F.transform(
        F.sequence(F.lit(0), F.col("blocks") - 1),
        lambda other: F.struct(
            F.least(F.col("own"), other).alias("low"),
            F.greatest(F.col("own"), other).alias("high"),
            (F.col("own") > other).cast("int").alias("side"),
            (F.col("own") != other).alias("crossed"),
        ),
    )
    compared = (
        placed.join(F.broadcast(blocks), "leaf")
        .withColumn("own", own)
        .select("vec_id", "copies", "vector", "leaves", "leaf", F.inline(meetings))
        .groupBy("leaf", "low", "high")
        .applyInPandas(lambda block: compare_leaf(block, min_cosine), "a long, b long, links long")
    )
    found = checkpointed(compared)
    links = found.where("b < 0").groupBy(F.col("a").alias("first")).agg(F.sum("links").alias("near"))
    tops = components(found.where("b >= 0").select("a", "b")).withColumnRenamed("node", "first")
    of_class = classes.join(links, "first", "left").join(tops, "first", "left").select(
        "vector",
        (F.coalesce("near", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component", "first").alias("component_id"),
    )
    return held.join(of_class, "vector", "left").select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component_id", "vec_id").alias("component_id"),
        (F.col("vec_id") == F.coalesce("component_id", "vec_id")).alias("kept"),
    )
