"""Exact copies of texts, found through an index of everything seen before.

The index maps the digest of each text seen to the row that stays. It is a minimal perfect hash: n digests have
n slots, one each, and the hash itself takes a few bits per digest. Every slot holds the full digest, so a
lookup compares bytes and can't mistake a new text for an old one. Digests are dealt into shards by
their first bytes, so shards are of even size however often a text is repeated.

The hash works in levels. On each level the digests that are left fall on random bits of a bitmap; those alone on
their bit are done, the others go on to the next level. A digest's slot is the number of bits set before its own.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagsift.sources.workspace import checkpointed, fresh_path

# Digests in one shard of the index, and digests looked up in it by one task, on average.
SHARD_DIGESTS = 100_000
# Texts that hold more than this share of all rows are joined by broadcast; there can't be more than its inverse.
HOT_SHARE = 1e-4

_MIX = np.uint64(0x9E3779B97F4A7C15)


def text_digests(docs: DataFrame) -> DataFrame:
    """``doc_id, digest``: SHA-256 of every text, with each run of ASCII white space read as one space."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        blank = b" \t\n\v\f\r"
        for batch in batches:
            digests = []
            for text in batch["text"]:
                data = text or b""
                words = b" ".join(data.split())
                before, after = data[:1] in blank and data, data[-1:] in blank and words
                digests.append(hashlib.sha256((b" " if before else b"") + words + (b" " if after else b"")).digest())
            yield pd.DataFrame({"doc_id": batch["doc_id"], "digest": digests})

    # Ids travel as text, since pandas turns whole numbers into inexact ones where some are null.
    rows = docs.select(F.col("doc_id").cast("string").alias("doc_id"), F.col("text").cast("binary").alias("text"))
    return rows.mapInPandas(run, "doc_id string, digest binary").withColumn("doc_id", F.col("doc_id").cast("long"))


def _words(digests: pd.Series) -> np.ndarray:
    return np.frombuffer(b"".join(digests), np.uint64).reshape(-1, 4)


def _bits(words: np.ndarray, level: int, size: int) -> np.ndarray:
    """Where digests fall on a level's bitmap of ``size`` bits."""
    x = words[:, level % 4] * (_MIX + np.uint64(2 * level)) ^ words[:, (level + 1) % 4]
    return ((x ^ (x >> np.uint64(31))) * _MIX >> np.uint64(20)) % np.uint64(size)


def perfect_hash(digests: pd.Series) -> tuple[list[np.ndarray], np.ndarray]:
    """The bitmaps of all levels, and each digest's slot. Digests must be distinct."""
    words, left = _words(digests), np.arange(len(digests))
    levels, slots, used = [], np.empty(len(digests), np.int64), 0
    while len(left):
        at = _bits(words[left], len(levels), 2 * len(left))
        alone = np.bincount(at.astype(np.int64), minlength=2 * len(left)) == 1
        done = alone[at]
        slots[left[done]] = used + np.cumsum(alone)[at[done]] - 1
        used += int(alone.sum())
        levels.append(alone)
        left = left[~done]
    return levels, slots


def slots_of(digests: pd.Series, levels: list[np.ndarray]) -> np.ndarray:
    """The slot of each digest; for digests that aren't in the hash any slot, or -1."""
    words, left = _words(digests), np.arange(len(digests))
    slots, used = np.full(len(digests), -1), 0
    for level, alone in enumerate(levels):
        at = _bits(words[left], level, len(alone))
        done = alone[at]
        slots[left[done]] = used + np.cumsum(alone)[at[done]] - 1
        used += int(alone.sum())
        left = left[~done]
    return slots


def _shard(digest: str, shards: int) -> F.Column:
    return F.pmod(F.xxhash64(digest), F.lit(shards)).cast("int")


def write_index(seen: DataFrame, path: str) -> None:
    """Write the index of ``seen`` (``digest, keep_id, n``, each digest once) to the new folder ``path``.

    One row per shard: ``shards, shard, sizes, bitmaps, digests, keepers, counts``.
    """
    shards = max(1, -(-seen.count() // SHARD_DIGESTS))

    def build(rows: pd.DataFrame) -> pd.DataFrame:
        levels, slots = perfect_hash(rows["digest"])
        rows = rows.iloc[np.argsort(slots)]
        return pd.DataFrame(
            {
                "shards": [shards],
                "shard": [rows["shard"].iloc[0]],
                "sizes": [[len(level) for level in levels]],
                "bitmaps": [np.packbits(np.concatenate(levels)).tobytes()],
                "digests": [b"".join(rows["digest"])],
                "keepers": [rows["keep_id"].to_numpy(np.int64).tobytes()],
                "counts": [rows["n"].to_numpy(np.int64).tobytes()],
            }
        )

    schema = "shards int, shard int, sizes array<int>, bitmaps binary, digests binary, keepers binary, counts binary"
    seen.withColumn("shard", _shard("digest", shards)).groupBy("shard").applyInPandas(build, schema).write.parquet(path)


def look_up(digests: DataFrame, path: str) -> DataFrame:
    """The rows of ``digests`` (``digest``, each once) that the index at ``path`` knows, with their ``keep_id, n``."""
    index = digests.sparkSession.read.parquet(path)
    first = index.select("shards").first()
    if first is None:
        return digests.select("digest", F.lit(None).cast("long").alias("keep_id"), F.lit(None).cast("long").alias("n")).where("false")
    shards = first["shards"]
    # Where many digests are looked up in a small index, several tasks share a shard.
    parts = max(1, -(-digests.count() // (shards * SHARD_DIGESTS)))

    def find(asked: pd.DataFrame, shard: pd.DataFrame) -> pd.DataFrame:
        if asked.empty or shard.empty:
            return pd.DataFrame({"digest": [], "keep_id": [], "n": []})
        row = shard.iloc[0]
        cuts = np.cumsum(row["sizes"])
        levels = np.split(np.unpackbits(np.frombuffer(row["bitmaps"], np.uint8))[: cuts[-1]].astype(bool), cuts[:-1])
        slots = slots_of(asked["digest"], levels)
        held = np.frombuffer(row["digests"], np.uint64).reshape(-1, 4)[slots]
        known = (held == _words(asked["digest"])).all(axis=1) & (slots >= 0)
        keepers, counts = (np.frombuffer(row[c], np.int64)[slots[known]] for c in ("keepers", "counts"))
        return pd.DataFrame({"digest": asked.loc[known, "digest"], "keep_id": keepers, "n": counts})

    part = F.pmod(F.xxhash64("digest", F.lit("part")), F.lit(parts)).cast("int")
    asked = digests.select("digest", _shard("digest", shards).alias("shard"), part.alias("part"))
    dealt = index.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))
    return asked.groupBy("shard", "part").cogroup(dealt.groupBy("shard", "part")).applyInPandas(find, "digest binary, keep_id long, n long")


def mark_copies(docs: DataFrame) -> DataFrame:
    """``doc_id, keep_id, group_size, kept, text_sha256`` for every row of ``docs``, copies included.

    Texts are equal if they are identical once each run of ASCII white space is one space. Of equal texts the row
    with the smallest ``doc_id`` stays. The lower half of the ids is indexed, and the rest is looked up there, as a
    later delivery would be; what the index doesn't know is grouped by itself.

    Null texts count as empty. Rows without an id come last; where no row of a group has one, ``keep_id`` is null and all of them are
    ``kept``. So are all rows that repeat the smallest id. An empty table gives no rows.
    """
    spark = docs.sparkSession
    rows = checkpointed(text_digests(docs))
    # Any number will do as the border; one near the middle makes both halves equal work.
    middle = rows.agg(F.percentile_approx("doc_id", 0.5, 100)).first()[0]
    old = F.coalesce(F.col("doc_id") <= F.lit(middle), F.lit(False))
    first = [F.min("doc_id").alias("keep_id"), F.count("*").alias("n")]
    path = fresh_path(spark, "seen-texts")
    seen = checkpointed(rows.where(old).groupBy("digest").agg(*first))
    write_index(seen, path)
    new = checkpointed(rows.where(~old).groupBy("digest").agg(*first))
    known = checkpointed(look_up(new.select("digest"), path))

    own = new.join(known.select("digest", F.col("keep_id").alias("old_id"), F.col("n").alias("old_n")), "digest", "left")
    total = F.col("n") + F.coalesce("old_n", F.lit(0))
    groups = own.select("digest", F.coalesce("old_id", "keep_id").alias("keep_id"), total.alias("group_size"))
    only_old = seen.join(known.select("digest"), "digest", "left_anti")
    groups = groups.unionByName(only_old.withColumnRenamed("n", "group_size"))
    # Most texts occur once and need no join; those that very many rows share are too few to be large together.
    several = checkpointed(groups.where("group_size > 1"))
    hot = F.col("group_size") > HOT_SHARE * rows.count()
    marked = rows.join(F.broadcast(several.where(hot).select("digest", F.struct("keep_id", "group_size").alias("hot"))), "digest", "left")
    often = marked.where("hot is not null").select("doc_id", "digest", "hot.*")
    rest = marked.where("hot is null").drop("hot").join(several.where(~hot), "digest", "left")
    alone = F.col("group_size").isNull()
    rest = rest.select(
        "doc_id", "digest", F.when(alone, F.col("doc_id")).otherwise(F.col("keep_id")).alias("keep_id"), F.coalesce("group_size", F.lit(1)).alias("group_size")
    )
    return often.unionByName(rest).select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), F.lower(F.hex("digest")).alias("text_sha256")
    )
