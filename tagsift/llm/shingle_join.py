"""Documents whose word shingles agree, joined exactly by token-combination prefixes.

A document is its set of shingles. Two sets with Jaccard similarity t or more lack few of each other's
members, so if each is sorted rarest first, their beginnings (prefixes) must have members in
common. Rare shingles are indexed one by one. Frequent ones, which many documents share,
are dealt into classes by a hash and indexed as pairs of one class; the prefix is extended until
two similar sets are sure to share a single shingle or such a pair. What is found is verified on the
whole sets.

Documents that share an index entry are first compared with one of them, the entry's pivot, which
connects most groups of near copies at one comparison per document. What this leaves
unconnected is joined by the most alike pairs that would connect it, and pairs that are still unconnected
are then compared one by one, so no link between groups is lost. Bit sketches rule out
nearly all pairs that are not similar before texts are moved: short ones of fixed length where many
sets meet, and then long ones with more bits than the sets have members.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagsift.llm.tables import shuffle_partitions
from tagsift.operators.components import components
from tagsift.sources.workspace import checkpointed, fresh_path

SHINGLE_WORDS = 5
MIN_PERCENT = 80
# Shingle frequencies are counted by a hash into so many counters.
COUNTERS = 2**16
# Sets under one entry that are compared at a time; more are compared block by block.
BLOCK_SETS = 2_000
# From so many sets on, an entry is crowded: pairs are then looked for under the first such entry only.
CROWDED_SETS = 50
# 64-bit words of a short sketch, and of the smallest long one.
SKETCH_WORDS = 8
# Sets smaller than this index single shingles only.
MIN_PAIRED = 64

_MIX = np.uint64(0x9E3779B97F4A7C15)
_BYTES = np.random.default_rng(11).integers(1, 2**63, 256, dtype=np.uint64)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * _MIX
    return x ^ (x >> np.uint64(29))


class Shingler:
    """Distinct shingle hashes of a text; A-Z count as a-z, and ASCII white space parts words."""

    def __init__(self, width: int):
        self.width = width
        self.powers = np.ones(1, np.uint64)
        self.inverse = np.ones(1, np.uint64)

    def __call__(self, text: str) -> np.ndarray:
        data = np.frombuffer(text.encode("utf-8", "surrogatepass"), np.uint8)
        blank = np.concatenate([[True], (data == 32) | ((data >= 9) & (data <= 13)), [True]])
        edges = np.flatnonzero(blank[1:] != blank[:-1])
        starts, ends = edges[::2], edges[1::2]
        if not len(starts):
            return np.empty(0, np.uint64)
        if len(self.powers) <= len(data):
            base = 0xD6E8FEB86659FD93
            n = 2 * len(data)
            self.powers = np.multiply.accumulate(np.array([1] + [base] * n, np.uint64))
            self.inverse = np.multiply.accumulate(np.array([1] + [pow(base, -1, 2**64)] * n, np.uint64))
        data = data + np.where((data >= 65) & (data <= 90), np.uint8(32), np.uint8(0))
        # A word's hash is a polynomial of its bytes: a difference of running sums, moved to power 0.
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_BYTES[data] * self.powers[: len(data)])])
        words = _mixed((sums[ends] - sums[starts]) * self.inverse[starts])
        width = min(self.width, len(words))
        runs = words[: len(words) - width + 1].copy()
        for i in range(1, width):
            runs = runs * np.uint64(0xD6E8FEB86659FD93) + words[i : len(words) - width + 1 + i]
        return np.unique(_mixed(runs + np.uint64(width)))


def _signed(x: np.ndarray) -> np.ndarray:
    return x.view(np.int64)


def sketch(shingles: np.ndarray, bits: int) -> np.ndarray:
    """Tells for each of ``bits`` bits whether the shingles that hash to it are odd in number.

    Two sketches differ in no more bits than their sets do in members.
    """
    odd = np.bincount(shingles % np.uint64(bits), minlength=bits) % 2
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def long_sketch(shingles: np.ndarray) -> np.ndarray:
    """A sketch of a power of two of bits, two per shingle at least."""
    return sketch(shingles, max(64 * SKETCH_WORDS, 2 ** (2 * len(shingles)).bit_length()))


def _halved(words: Column) -> Column:
    """A sketch of half as many bits, from a sketch of a power of two of bits."""
    half = (F.size(words) / 2).cast("int")
    return F.zip_with(F.slice(words, F.lit(1), half), F.slice(words, half + 1, half), lambda x, y: x.bitwiseXOR(y))


def _differing(a: Column, b: Column) -> Column:
    """In how many bits two sketches of equal length differ."""
    return F.aggregate(F.zip_with(a, b, lambda x, y: F.bit_count(x.bitwiseXOR(y))), F.lit(0), lambda x, y: x + y)


def shingle_sets(docs: DataFrame, width: int) -> DataFrame:
    """``doc_id, n_shingles, set_id, sketch, long_sketch, counts``; equal sets have equal ids, and empty ones null.

    Each task adds one row that has ``counts`` only: how often shingles fell on each of COUNTERS counters.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        shingles, counts = Shingler(width), np.zeros(COUNTERS, np.int64)
        columns = ["doc_id", "n_shingles", "set_id", "sketch", "long_sketch", "counts"]
        for batch in batches:
            sets = [shingles(text or "") for text in batch["text"]]
            ids = [int(_signed(_mixed(s).sum(keepdims=True))[0]) if len(s) else None for s in sets]
            members = np.concatenate([*sets, np.empty(0, np.uint64)]) % np.uint64(COUNTERS)
            counts += np.bincount(members.astype(np.int64), minlength=COUNTERS)
            yield pd.DataFrame(
                {
                    "doc_id": batch["doc_id"],
                    "n_shingles": [len(s) for s in sets],
                    "set_id": pd.array(ids, "Int64"),
                    "sketch": [sketch(s, 64 * SKETCH_WORDS) for s in sets],
                    "long_sketch": [long_sketch(s) for s in sets],
                    "counts": None,
                }
            )
        yield pd.DataFrame([(*[None] * 5, counts)], columns=columns)

    schema = "doc_id long, n_shingles long, set_id long, sketch array<long>, long_sketch array<long>, counts array<long>"
    return docs.select("doc_id", "text").mapInPandas(run, schema)


def shingle_frequencies(found: DataFrame) -> np.ndarray:
    """How often shingles occur, summed over those that share a counter."""
    counted = found.select(F.posexplode("counts").alias("counter", "n")).where("n > 0")
    counts = np.zeros(COUNTERS, np.int64)
    for counter, n in counted.groupBy("counter").agg(F.sum("n")).collect():
        counts[counter] = n
    return counts


def index_entries(shingles: np.ndarray, counts: np.ndarray, percent: int) -> np.ndarray:
    """What a set is indexed under. Two sets of the wanted similarity share at least one entry.

    Members are taken rarest first until, whichever of them a similar set lacks, it still has one of the
    rare ones or two of one class of frequent ones. Classes depend on the size band of the smaller set, so a
    set whose partners can fall in the band below has entries for either band.
    """
    n = len(shingles)
    least = -(-n * percent // 100)
    wanted = n - least + 1
    often = counts[shingles % np.uint64(COUNTERS)]
    ordered = np.lexsort((shingles, often))
    shingles, often = shingles[ordered], often[ordered]
    frequent_from = np.searchsorted(often, 2 * counts.mean() + 50, "right")
    entries = []
    for band in {n.bit_length(), int(least).bit_length()}:
        if 2 ** (band - 1) < MIN_PAIRED:
            entries.append(shingles[:wanted])
            continue
        rare = shingles[: min(wanted, frequent_from)]
        entries.append(rare)
        if len(rare) == wanted:
            continue
        frequent = shingles[frequent_from:]
        classes = frequent // np.uint64(COUNTERS) % np.uint64(max(1, 2 ** (band - 1) * (100 - percent) // 200))
        again = np.ones(len(frequent), bool)
        again[np.unique(classes, return_index=True)[1]] = False
        frequent = frequent[: np.searchsorted(np.cumsum(again), wanted - len(rare)) + 1]
        order = np.argsort(classes[: len(frequent)], kind="stable")
        frequent, classes = frequent[order], classes[: len(frequent)][order]
        for step in range(1, len(frequent)):
            same = classes[step:] == classes[:-step]
            if not same.any():
                break
            low, high = np.minimum(frequent[step:], frequent[:-step]), np.maximum(frequent[step:], frequent[:-step])
            entries.append(_mixed(low * _MIX + high + np.uint64(band))[same])
    return np.unique(np.concatenate(entries))


def _spanning(pairs: list[tuple[int, int]], unlike: list[float], ids: np.ndarray, tops: np.ndarray) -> list[tuple[int, int]]:
    """The most alike pairs that connect all groups (``tops``) that the pairs connect, without a circle.

    Ties go by the sets' ids, so entries with the same sets choose the same pairs.
    """
    above: dict[int, int] = {}

    def end(top: int) -> int:
        while top in above:
            above[top] = top = above.get(above[top], above[top])
        return top

    kept = []
    for _, i, j in sorted((u, *sorted((i, j), key=ids.__getitem__)) for u, (i, j) in zip(unlike, pairs, strict=True)):
        a, b = end(tops[i]), end(tops[j])
        if a != b:
            above[a] = b
            kept.append((i, j))
    return kept


def meeting_pairs(rows: pd.DataFrame, percent: int, spanning: bool = False) -> pd.DataFrame:
    """Pairs of unconnected sets that may be similar; of crowded entries, only the first that both have gives them.

    ``rows`` holds the sets of some entries' blocks (``low`` and ``high``, which may be the same block).
    With ``spanning``, each block gives fewer pairs than it has sets: enough to connect the same sets if all are similar.
    """
    rows = rows.sort_values(["entry", "low", "high", "set_id"], ignore_index=True)
    keys = rows[["entry", "low", "high"]].to_numpy()
    cuts = np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1
    sketches = np.array(rows["sketch"].tolist(), np.int64).view(np.uint64)
    ids, tops, sizes = (rows[c].to_numpy() for c in ("set_id", "top", "n"))
    own, lists = rows["own"].to_numpy(), rows["entries"].to_numpy()
    found = []
    for start, stop in zip([0, *cuts], [*cuts, len(rows)], strict=True):
        entry, low, high = keys[start]
        left = np.arange(start, stop)[own[start:stop] == low]
        right = np.arange(start, stop)[own[start:stop] == high]
        pairs, unlike = [], []
        for i in left:
            others = right[ids[right] > ids[i]] if low == high else right
            others = others[tops[others] != tops[i]]
            total = sizes[others] + sizes[i]
            # Of the members of both sets together, at most this share is in one of them only.
            bits = np.bitwise_count(sketches[others] ^ sketches[i]).sum(axis=1, dtype=np.int64)
            near = (100 + percent) * np.maximum(bits, np.abs(sizes[others] - sizes[i])) <= (100 - percent) * total
            pairs += [(i, j) for j in others[near]]
            unlike += (bits / total)[near].tolist()
        if spanning:
            found += [(ids[i], ids[j]) for i, j in _spanning(pairs, unlike, ids, tops)]
            continue
        earlier = {i: {e for e in lists[i] if e < entry} for i in {x for pair in pairs for x in pair}}
        found += [(ids[i], ids[j]) for i, j in pairs if earlier[i].isdisjoint(earlier[j])]
    return pd.DataFrame(found, columns=["a", "b"], dtype=np.int64)


def _verified(pairs: DataFrame, docs: DataFrame, holders: DataFrame, width: int, percent: int) -> DataFrame:
    """The pairs of sets ``a, b`` that are similar enough; ``holders`` names a document for each set."""
    spark = docs.sparkSession
    for side in ("a", "b"):
        held = [F.col(c).alias(f"{c}_{side}") for c in ("doc_id", "n", "long_sketch")]
        pairs = pairs.join(holders.select(F.col("set_id").alias(side), *held), side)
    # Similar sets differ little in size, so one sketch is a few halvings longer than the other at most.
    for _ in range((100 // percent).bit_length()):
        longer = {side: F.size(f"long_sketch_{side}") > F.size(f"long_sketch_{other}") for side, other in ("ab", "ba")}
        halved = {side: F.when(longer[side], _halved(F.col(f"long_sketch_{side}"))) for side in "ab"}
        pairs = pairs.withColumns({f"long_sketch_{side}": F.coalesce(halved[side], f"long_sketch_{side}") for side in "ab"})
    pairs = pairs.where((100 + percent) * _differing(F.col("long_sketch_a"), F.col("long_sketch_b")) <= (100 - percent) * (F.col("n_a") + F.col("n_b")))
    pairs = pairs.withColumnsRenamed({"doc_id_a": "doc_a", "doc_id_b": "doc_b"})
    pairs = checkpointed(pairs.select("a", "b", "doc_a", "doc_b"))
    # A written table has a known size: while these ids are few, Spark broadcasts them and moves no other text.
    path = fresh_path(spark, "compared-ids")
    pairs.select(F.explode(F.array("doc_a", "doc_b")).alias("doc_id")).distinct().write.parquet(path)
    compared = docs.select("doc_id", "text").join(spark.read.parquet(path), "doc_id", "left_semi")
    path = fresh_path(spark, "compared-texts")
    compared.write.parquet(path)
    texts = spark.read.schema(compared.schema).parquet(path)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        shingles = Shingler(width)
        for batch in batches:
            good = []
            for left, right in zip(batch["text_a"], batch["text_b"], strict=True):
                left, right = shingles(left), shingles(right)
                both = len(np.intersect1d(left, right, assume_unique=True))
                good.append(100 * both >= percent * (len(left) + len(right) - both))
            yield batch.loc[good, ["a", "b"]]

    for side in ("a", "b"):
        pairs = pairs.join(texts.select(F.col("doc_id").alias(f"doc_{side}"), F.col("text").alias(f"text_{side}")), f"doc_{side}")
    return checkpointed(pairs.select("a", "b", "text_a", "text_b").mapInPandas(run, "a long, b long"))


def join_similar(docs: DataFrame, width: int = SHINGLE_WORDS, percent: int = MIN_PERCENT) -> DataFrame:
    """``doc_id, n_shingles, component_id`` for every row of ``docs``.

    Documents are linked where ``100 * shared >= percent * all`` holds for their distinct shingles of
    ``width`` words; a text with fewer words is one shingle. ``component_id`` is the smallest ``doc_id``
    that links lead to. Null texts and texts without words have no shingles and no links. Repeated
    rows each keep a row, but an id must stand for one text; an empty table gives no rows.
    """
    found = checkpointed(shingle_sets(docs, width))
    sets, counts = found.where("counts is null").drop("counts"), shingle_frequencies(found.where("counts is not null"))

    def index(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        shingles = Shingler(width)
        for batch in batches:
            rows = []
            for text in batch["text"]:
                found = shingles(text or "")
                if len(found):
                    set_id = int(_signed(_mixed(found).sum(keepdims=True))[0])
                    rows.append((set_id, len(found), _signed(index_entries(found, counts, percent))))
            yield pd.DataFrame(rows, columns=["set_id", "n", "entries"])

    indexed = docs.select("text").mapInPandas(index, "set_id long, n long, entries array<long>")
    entries = checkpointed(indexed.dropDuplicates(["set_id"])).select(F.explode("entries").alias("entry"), "set_id", "n")
    # Dealt out by entry once, for the counting and the join alike; both read the same columns.
    entries = entries.repartition(shuffle_partitions(docs.sparkSession), "entry")
    several = (
        entries.groupBy("entry")
        .agg(F.min("set_id").alias("low"), F.max("set_id").alias("high"), F.max("n").alias("most"))
        .where("low < high and most > 0")
    )
    shared = entries.join(several.select("entry"), "entry")
    holders = sets.where("set_id is not null").groupBy("set_id").agg(
        F.min("doc_id").alias("doc_id"),
        *[F.first(c).alias(name) for c, name in (("n_shingles", "n"), ("sketch", "sketch"), ("long_sketch", "long_sketch"))],
    )
    shared = checkpointed(shared)
    # The pivot is the set with the smallest hash, so that a group's entries mostly have the same few pivots.
    one = F.struct("set_id", "n")
    pivots = shared.groupBy("entry").agg(F.min_by(one, F.xxhash64("set_id")).alias("pivot"))
    fits = 100 * F.least("n", "pivot.n") >= percent * F.greatest("n", "pivot.n")
    met = shared.join(pivots, "entry").where((F.col("set_id") != F.col("pivot.set_id")) & fits)
    pairs = met.select(
        F.col("pivot.set_id").alias("a"), F.col("set_id").alias("b"), (F.col("pivot.n") + F.col("n")).alias("total")
    ).distinct()
    for side in ("a", "b"):
        pairs = pairs.join(holders.select(F.col("set_id").alias(side), F.col("sketch").alias(f"sketch_{side}")), side)
    # Of the members of both sets together, at most this share is in one of them only.
    bits = _differing(F.col("sketch_a"), F.col("sketch_b"))
    pairs = pairs.where((100 + percent) * bits <= (100 - percent) * F.col("total")).select("a", "b")
    links = _verified(pairs, docs, holders, width, percent)

    def meet(spanning: bool) -> Callable[[pd.DataFrame], pd.DataFrame]:
        return lambda rows: meeting_pairs(rows, percent, spanning)

    # Copies that their pivots leave apart are first connected by few pairs; then all pairs that are still apart follow.
    for spanning in (True, False):
        tops = components(links).select(F.col("node").alias("set_id"), "component")
        grouped = shared.join(tops, "set_id", "left").withColumn("top", F.coalesce("component", "set_id")).drop("component")
        apart = grouped.groupBy("entry").agg(
            F.min("top").alias("least"), F.max("top").alias("most"), F.count("*").alias("sets")
        ).where("least < most")
        still_open = checkpointed(grouped.join(apart.select("entry", "sets"), "entry"))
        of_set = still_open.groupBy("set_id").agg(F.collect_list(F.when(F.col("sets") >= CROWDED_SETS, F.col("entry"))).alias("entries")).join(
            holders.select("set_id", "sketch"), "set_id"
        )
        blocks = F.ceil(F.col("sets") / BLOCK_SETS).cast("int")
        own = F.pmod(F.xxhash64("set_id"), blocks).cast("int")
        meetings = F.transform(
            F.sequence(F.lit(0), blocks - 1),
            lambda other: F.struct(F.least("own", other).alias("low"), F.greatest("own", other).alias("high")),
        )
        tasks = 16 * shuffle_partitions(docs.sparkSession)
        rest = (
            still_open.join(of_set, "set_id")
            .withColumn("own", own)
            .select("entry", "set_id", "n", "top", "own", "sketch", "entries", F.inline(meetings))
            .groupBy(F.pmod(F.xxhash64("entry", "low", "high"), F.lit(tasks)))
            .applyInPandas(meet(spanning), "a long, b long")
            .distinct()
        )
        links = links.unionByName(_verified(rest, docs, holders, width, percent))

    tops = components(links).select(F.col("node").alias("set_id"), "component")
    of_set = holders.join(tops, "set_id", "left").select("set_id", "doc_id", F.coalesce("component", "set_id").alias("component"))
    smallest = of_set.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    known = of_set.join(smallest, "component").select("set_id", "component_id")
    return sets.join(known, "set_id", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")
    )
