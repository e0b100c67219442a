"""Hard negatives for training embeddings: rows of other labels nearly as close to an anchor as its positives.

Vectors are kept in blocks by column. For an anchor a block's columns are read in the order of the anchor's own
values, largest magnitude first, and added to the scores so far. What the columns still to come can add
lies between bounds that follow from their smallest and largest values. Rows whose score
can no longer matter leave the bitmap of candidates, so late columns are read for few rows.

Anchors and blocks meet in groups of bounded size. A first scan finds each anchor's positives, a second
one the negatives within the window that each positive sets.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tagsift.sources.workspace import checkpointed

BLOCK_ROWS = 4096
GROUP_ANCHORS = 1024
# Columns read between two looks at the candidates.
STEP_COLUMNS = 8
SCALE = 256

_BLOCK = "block long, ids binary, labels binary, columns binary, width int"
_FOUND = "anchor_id long, positive_id long, positive_score long, negative_id long, negative_score long"


def usable_vectors(vectors: DataFrame, scale: int = SCALE) -> DataFrame:
    """``vec_id, label, vector``: components times ``scale``, rounded down; rows that lack a part of it are left out."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & finite).select(
        F.col("vec_id").cast("long").alias("vec_id"),
        F.col("label").cast("long").alias("label"),
        F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("long")).alias("vector"),
    )


def column_blocks(vectors: DataFrame, rows: int = BLOCK_ROWS) -> tuple[DataFrame, int]:
    """The vectors in blocks of about ``rows``, column by column, and how many; shorter vectors are filled up with zeros."""
    blocks = max(1, -(-vectors.count() // rows))

    def build(part: pd.DataFrame) -> pd.DataFrame:
        width = max(map(len, part["vector"]))
        columns = np.zeros((width, len(part)), np.int64)
        for n, vector in enumerate(part["vector"]):
            columns[: len(vector), n] = vector
        if np.abs(columns).max(initial=0) < 2**31:
            columns = columns.astype(np.int32)
        ids, labels = (part[c].to_numpy(np.int64).tobytes() for c in ("vec_id", "label"))
        return pd.DataFrame([(part["block"].iloc[0], ids, labels, columns.tobytes(), width)])

    dealt = vectors.withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(blocks)))
    return dealt.groupBy("block").applyInPandas(build, _BLOCK), blocks


class Block:
    """A block's rows, with the smallest and largest value of each column."""

    def __init__(self, row: pd.Series):
        self.ids, self.labels = np.frombuffer(row["ids"], np.int64), np.frombuffer(row["labels"], np.int64)
        shape = row["width"], len(self.ids)
        kind = np.int32 if len(row["columns"]) == 4 * shape[0] * shape[1] else np.int64
        self.columns = np.frombuffer(row["columns"], kind).reshape(shape)
        self.low, self.high = self.columns.min(axis=1).astype(np.int64), self.columns.max(axis=1).astype(np.int64)

    def scan(self, anchor: np.ndarray, rows: np.ndarray, wanted: Callable) -> tuple[np.ndarray, np.ndarray]:
        """Those of ``rows`` that ``wanted(lowest, highest)`` never excludes by the bounds of their scores, and their scores."""
        anchor = np.pad(anchor[: len(self.columns)], (0, max(0, len(self.columns) - len(anchor))))
        order = np.argsort(-np.abs(anchor), kind="stable")
        ends = np.sort([anchor * self.low, anchor * self.high], axis=0)[:, order]
        scores = np.zeros(len(rows), np.int64)
        for at in range(0, len(order), STEP_COLUMNS):
            step = order[at : at + STEP_COLUMNS]
            scores += anchor[step] @ self.columns[step[:, None], rows]
            least, most = ends[:, at + STEP_COLUMNS :].sum(axis=1)
            kept = wanted(scores + least, scores + most)
            rows, scores = rows[kept], scores[kept]
            if not len(rows):
                break
        return rows, scores


def _highest(values: np.ndarray, n: int) -> int:
    """The n-th highest value; with fewer values a number below all."""
    return np.partition(values, -n)[-n] if len(values) >= n else np.iinfo(np.int64).min


def _first(rows: np.ndarray, scores: np.ndarray, ids: np.ndarray, n: int) -> np.ndarray:
    """Where the ``n`` highest scores are, ties by smaller id."""
    return np.lexsort((ids[rows], -scores))[:n]


def positives_in(block: Block, anchors: pd.DataFrame, n: int) -> list[tuple]:
    """Each anchor's ``n`` best rows of its own label in the block."""
    found = []
    for anchor_id, label, vector in zip(anchors["vec_id"], anchors["label"], anchors["vector"], strict=True):
        rows = np.flatnonzero((block.labels == label) & (block.ids != anchor_id))
        rows, scores = block.scan(vector, rows, lambda least, most: most >= _highest(least, n))
        found += [(anchor_id, block.ids[rows[i]], scores[i], None, None) for i in _first(rows, scores, block.ids, n)]
    return found


def negatives_in(block: Block, anchors: pd.DataFrame, n: int, percent: int) -> list[tuple]:
    """For each anchor and positive, the ``n`` best rows of other labels in the positive's window."""
    found = []
    for anchor_id, label, vector, positives in zip(anchors["vec_id"], anchors["label"], anchors["vector"], anchors["positives"], strict=True):
        windows = {p["positive_score"]: (-(-percent * p["positive_score"] // 100), p["positive_score"]) for p in positives}

        def wanted(least: np.ndarray, most: np.ndarray) -> np.ndarray:
            kept = np.zeros(len(least), bool)
            for low, high in windows.values():
                inside = least[(least >= low) & (most <= high)]
                kept |= (most >= max(low, _highest(inside, n))) & (least <= high)
            return kept

        rows, scores = block.scan(vector, np.flatnonzero(block.labels != label), wanted)
        for p in positives:
            low, high = windows[p["positive_score"]]
            inside = (scores >= low) & (scores <= high)
            here, there = rows[inside], scores[inside]
            found += [
                (anchor_id, p["positive_id"], p["positive_score"], block.ids[here[i]], there[i]) for i in _first(here, there, block.ids, n)
            ]
    return found


def _scanned(blocks: DataFrame, n_blocks: int, anchors: DataFrame, find: Callable) -> DataFrame:
    """What ``find(block, anchors)`` gives for every block and every group of anchors."""
    groups = max(1, -(-anchors.count() // GROUP_ANCHORS))

    def run(block: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        rows = [] if block.empty or asked.empty else find(Block(block.iloc[0]), asked)
        return pd.DataFrame(rows, columns=[c.split(" ")[0] for c in _FOUND.split(", ")]).astype("Int64")

    met = blocks.withColumn("group", F.explode(F.sequence(F.lit(0), F.lit(groups - 1))))
    group, every_block = F.pmod(F.xxhash64("vec_id"), F.lit(groups)).cast("int"), F.sequence(F.lit(0).cast("long"), F.lit(n_blocks - 1).cast("long"))
    asked = anchors.withColumn("group", group).withColumn("block", F.explode(every_block))
    return met.groupBy("block", "group").cogroup(asked.groupBy("block", "group")).applyInPandas(run, _FOUND)


def mine_hard_negatives(vectors: DataFrame, anchors: Column, positives: int = 5, negatives: int = 5, percent: int = 80) -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    ``vectors`` has ``vec_id, embedding, label``; ``anchors`` is a condition that picks the anchors among them. Scores are inner
    products of components times 256, rounded down; they are exact below 2^63. An anchor's positives are
    the rows of its label with the highest scores. Each positive has the highest-scoring rows of other labels whose score is at most
    the positive's and at least ``percent`` of it. Ties go to the smaller id.

    Rows take no part if id, label, vector or a component is null, or a component is not finite. Ids must not
    repeat. Anchors without positives, and positives without negatives, have no rows.
    """
    usable = usable_vectors(vectors)
    blocks, n_blocks = column_blocks(usable)
    blocks = checkpointed(blocks)
    asked = checkpointed(usable.where(anchors))

    by_score = Window.partitionBy("anchor_id").orderBy(F.desc("positive_score"), "positive_id")
    found = _scanned(blocks, n_blocks, asked, lambda block, rows: positives_in(block, rows, positives))
    best = found.withColumn("rank", F.row_number().over(by_score)).where(F.col("rank") <= positives)
    lists = best.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_list(F.struct("positive_id", "positive_score")).alias("positives"))
    asked = checkpointed(asked.join(lists, "vec_id"))

    by_score = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("negative_score"), "negative_id")
    found = _scanned(blocks, n_blocks, asked, lambda block, rows: negatives_in(block, rows, negatives, percent))
    best = found.withColumn("rank", F.row_number().over(by_score)).where(F.col("rank") <= negatives)
    return best.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
