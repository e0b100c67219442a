"""Document fingerprints by winnowing.

Every run of GRAM visible characters is hashed; of each WINDOW hashes in a row
the smallest is kept, the rightmost of equal ones, with its position. Two
texts that share GRAM + WINDOW - 1 visible characters in a row therefore share
a kept hash, wherever the passage stands in either text.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagsift.llm.tables import shuffle_partitions

GRAM = 16  # a power of two
WINDOW = 32  # a power of two


def winnow(text: str, gram: int = GRAM, window: int = WINDOW) -> tuple[np.ndarray, np.ndarray]:
    """``(hashes, positions)`` kept of one text, in text order.

    White space and the case of A-Z are ignored; positions count code points of the text as it
    is. A text shorter than one gram is hashed as a whole; one without visible characters has
    no hashes.
    """
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    places = np.flatnonzero(codes > 32)
    codes = codes[places].astype(np.uint64)
    if not len(codes):
        return np.empty(0, np.uint32), np.empty(0, np.int64)
    codes[(codes >= 65) & (codes <= 90)] += np.uint64(32)
    if len(codes) < gram:
        codes = np.concatenate([codes, np.zeros(gram - len(codes), np.uint64)])
    mixed = (codes + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
    hashes = mixed ^ (mixed >> np.uint64(29))
    factor, width = 0xD6E8FEB86659FD93, 1
    while width < gram:
        hashes = hashes[:-width] * np.uint64(factor) + hashes[width:]
        factor, width = factor * factor % 2**64, 2 * width
    hashes = (hashes ^ (hashes >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    # Hash above, distance from the end below: the least key is the least hash, rightmost of equals.
    last = np.uint64(0xFFFFFFFF)
    keys = (hashes & ~last) | (last - np.arange(len(hashes), dtype=np.uint64))
    if len(keys) <= window:
        kept = keys.min(keepdims=True)
    else:
        width = 1
        while width < window:
            keys = np.minimum(keys[:-width], keys[width:])
            width *= 2
        kept = keys[np.concatenate([[True], keys[1:] != keys[:-1]])]
    at = (last - (kept & last)).astype(np.int64)
    return (kept >> np.uint64(32)).astype(np.uint32), places[np.minimum(at, len(places) - 1)]


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Shared share of two fingerprints' distinct hashes; 1 for two empty ones."""
    a, b = np.unique(a), np.unique(b)
    both = len(np.intersect1d(a, b, assume_unique=True))
    return both / (len(a) + len(b) - both) if len(a) or len(b) else 1.0


def encoded(hashes: np.ndarray) -> str:
    """Hashes in text order, little-endian, as base64."""
    return base64.b64encode(hashes.astype("<u4").tobytes()).decode()


def fingerprints(docs: DataFrame) -> DataFrame:
    """``doc_id, n_chars, hashes, positions`` of every document; a null text counts as empty."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [winnow(text) for text in batch["text"]]
            yield pd.DataFrame(
                {
                    "doc_id": batch["doc_id"],
                    "n_chars": [len(text) for text in batch["text"]],
                    "hashes": [h.astype(np.int64) for h, _ in found],
                    "positions": [p for _, p in found],
                }
            )

    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    return rows.mapInPandas(run, "doc_id long, n_chars long, hashes array<long>, positions array<long>")


def with_following(docs: DataFrame, stretches: int) -> DataFrame:
    """Rows ``stretch, borrowed, doc_id, text`` in which each document stands before the next one.

    The order is by descending ``doc_id`` (equal ids: by text; rows without an id come last) and wraps around. It
    is cut into stretches near ids found by approximate percentiles; the first document of a stretch is
    also lent to the stretch before it, so that a task sees the follower of each of its documents
    and texts move once.
    """
    shares = [i / stretches for i in range(stretches)]
    near = docs.agg(F.percentile_approx("doc_id", shares, max(10_000, 20 * stretches))).first()[0] or []
    # Percentiles of large ids are inexact. The highest id up to each of them is one that a document has.
    borders = F.array(*[F.lit(x).cast("long") for x in sorted(set(near))])
    above = F.size(F.filter(borders, lambda x: x < F.col("doc_id")))
    highest = docs.where("doc_id is not null").groupBy(above).agg(F.max("doc_id")).collect()
    firsts = sorted((row[1] for row in highest), reverse=True) or [None]
    n = len(firsts)
    steps = [2**i for i in reversed(range(n.bit_length()))]
    cuts = F.array(*[F.lit(x).cast("long") for x in firsts])
    # Binary search: how many stretches begin at or above this id.
    begun = F.aggregate(
        F.array(*[F.lit(s) for s in steps]) if steps else F.array(F.lit(0)),
        F.lit(0),
        lambda at, step: F.when(
            (at + step <= n) & (F.get(cuts, at + step - 1) >= F.col("doc_id")), at + step
        ).otherwise(at),
    )
    own = F.when(F.col("doc_id").isNull(), n - 1).otherwise(begun - 1)
    first_of_stretch = F.get(cuts, F.col("_own")).eqNullSafe(F.col("doc_id"))
    places = F.when(
        first_of_stretch,
        F.array(
            F.struct(F.col("_own").alias("stretch"), F.lit(False).alias("borrowed")),
            F.struct(((F.col("_own") + n - 1) % max(n, 1)).alias("stretch"), F.lit(True).alias("borrowed")),
        ),
    ).otherwise(F.array(F.struct(F.col("_own").alias("stretch"), F.lit(False).alias("borrowed"))))
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), own.alias("_own"))
    return (
        rows.select(F.inline(places), "doc_id", "text")
        .repartition(stretches, "stretch")
        .sortWithinPartitions("stretch", "borrowed", F.desc("doc_id"), "text")
    )


EDITED_SCHEMA = (
    "doc_id string, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
    "near_edited double, near_next double"
)


def edited_fingerprints(docs: DataFrame) -> DataFrame:
    """Each document's fingerprint against that of an edited text and of the next document.

    The edited text has its last third (``floor(n_chars / 3)`` code points) replaced by the first
    as many code points of the next document by descending ``doc_id``; the first follows the
    last. ``near_edited`` and ``near_next`` are the likeness of the document's
    fingerprint to the edited text's and to the next document's. Null texts count as empty, rows
    that repeat an id are documents of their own, and an empty table gives no rows.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = None
        for batch in batches:
            rows = []
            for stretch, borrowed, doc_id, text in batch.itertuples(index=False, name=None):
                if held is None and borrowed:
                    continue
                now = winnow(text)[0]
                if held is not None and held[0] == stretch:
                    _, own_id, own, marks = held
                    cut = len(own) // 3
                    edited = own[: len(own) - cut] + text[:cut]
                    edited_marks = winnow(edited)[0]
                    sha = hashlib.sha256(edited.encode("utf-8", "surrogatepass")).hexdigest()
                    near = likeness(marks, edited_marks), likeness(marks, now)
                    rows.append((own_id, len(own), sha, encoded(marks), encoded(edited_marks), *near))
                held = None if borrowed else (stretch, doc_id, text, now)
            names = ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"]
            yield pd.DataFrame(rows, columns=names).astype({"doc_id": object})

    ordered = with_following(docs.select("doc_id", "text"), 2 * shuffle_partitions(docs.sparkSession))
    # Ids travel as text, since pandas turns whole numbers into inexact ones where some are null.
    rows = ordered.select("stretch", "borrowed", F.col("doc_id").cast("string"), "text").mapInPandas(run, EDITED_SCHEMA)
    return rows.withColumn("doc_id", F.col("doc_id").cast("long"))
