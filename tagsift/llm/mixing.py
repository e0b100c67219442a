"""Mixing sources to target weights by deadline scheduling.

Each source's rows form blocks. In an order of slots, one block each, a source of weight w may
place its j-th block (from 0) from slot j / w on (its release) and must place it before slot
(j + 1) / w (its deadline). Serving the released block with the earliest deadline keeps
every source within one block of its target weight at every point of the order. How many blocks of each
source come before a slot follows from the releases and deadlines around it, so tasks
work out ranges of slots side by side. When a source runs out, the others go on with their weights in
the same relation.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator, Mapping
from fractions import Fraction
from itertools import count

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagsift.llm.numbering import numbered
from tagsift.llm.tables import shuffle_partitions

BLOCK_ROWS = 16
# Slots that a task works out at a time.
RANGE_SLOTS = 100_000
# Weights default to the source's size to this power, which favours small sources.
SIZE_POWER = 0.7


def whole_shares(weights: Mapping[str, float], slots: int) -> dict[str, int]:
    """Weights as whole numbers whose products with slots fit 64 bits.

    Each is exact to one part in 2^61 / ``slots`` of the sum, which over all ``slots`` moves
    a source by ``slots``^2 / 2^61 blocks: less than a millionth of one for a million slots.
    """
    parts, total = 2**61 // slots, sum(map(Fraction, weights.values()))
    shares, upto, given = {}, Fraction(0), 0
    for s, w in weights.items():
        upto += Fraction(w)
        edge = round(upto / total * parts)
        shares[s], given = max(1, edge - given), edge
    return shares


def placed_before(shares: Mapping[str, int], slot: int) -> dict[str, int]:
    """How many blocks of each source come before ``slot``.

    All blocks due by then do. Of the others, at most one per source is released; leaving out those
    with the latest deadlines, the slots that would stay idle are those that the ones left out fill.
    """
    total = sum(shares.values())
    released = {s: -(-slot * n // total) for s, n in shares.items()}
    due = {s: -(-released[s] * total // n) for s, n in shares.items()}
    early = sorted(((due[s], s) for s in shares if due[s] > slot), reverse=True)
    if not slot or not early:
        return released
    begins = {s: (released[s] - 1) * total // shares[s] for _, s in early}
    start = min(begins.values()) + 1
    # Blocks released before each slot from ``start`` to ``slot``, less the slots before it.
    arrivals = np.zeros(slot - start + 1, np.int64)
    for s, n in shares.items():
        first = -(-start * n // total)
        arrivals[0] += first
        at = np.arange(first, released[s], dtype=np.int64) * total // n
        arrivals += np.bincount(at - start + 1, minlength=len(arrivals))
    spare = np.cumsum(arrivals) - np.arange(start, slot + 1)
    idle = 0
    for _, s in early:
        later = spare[begins[s] + 1 - start :]
        later -= 1
        if -later.min() > idle:
            idle += 1
        else:
            released[s] -= 1
    return released


def serve(shares: Mapping[str, int], slot: int) -> Iterator[tuple[str, int, int, int]]:
    """Source, block, release and deadline of each slot from ``slot`` on."""
    total = sum(shares.values())

    def block(s: str, j: int) -> tuple[int, int, str, int]:
        return j * total // shares[s], -(-(j + 1) * total // shares[s]), s, j

    waiting = [block(s, j) for s, j in placed_before(shares, slot).items()]
    heapq.heapify(waiting)
    ready: list[tuple[int, str, int, int]] = []
    for at in count(slot):
        while waiting and waiting[0][0] <= at:
            release, deadline, s, j = heapq.heappop(waiting)
            heapq.heappush(ready, (deadline, s, j, release))
        deadline, s, j, release = heapq.heappop(ready)
        yield s, j, release, deadline
        heapq.heappush(waiting, block(s, j + 1))


def phases(blocks: Mapping[str, int], weights: Mapping[str, float]) -> list[tuple[int, int, dict[str, int], dict[str, int]]]:
    """Rows ``(begin, length, shares, placed)``, one for each set of sources that have blocks left.

    A phase starts at slot ``begin`` and lasts until a source runs out; ``placed`` counts each source's blocks before it.
    """
    left = {s: n for s, n in sorted(blocks.items()) if n}
    begin, rows = 0, []
    while left:
        shares = whole_shares({s: weights[s] for s in left}, sum(left.values()))
        total = sum(shares.values())
        # No source places its last block before that is released.
        length = min((n - 1) * total // shares[s] for s, n in left.items())
        for s, j, _, _ in serve(shares, length):
            length += 1
            if j + 1 == left[s]:
                break
        rows.append((begin, length, shares, {s: blocks[s] - n for s, n in left.items()}))
        used = placed_before(shares, length)
        left = {s: n - used[s] for s, n in left.items() if n > used[s]}
        begin += length
    return rows


def _slots(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The blocks of each range of slots."""
    for batch in batches:
        for begin, first, stop, names, shares, placed in batch.itertuples(index=False, name=None):
            before = dict(zip(names, map(int, placed), strict=True))
            served = serve(dict(zip(names, map(int, shares), strict=True)), first)
            rows = [
                (s, before[s] + j, begin + release, begin + deadline, begin + slot)
                for slot, (s, j, release, deadline) in zip(range(first, stop), served)
            ]
            yield pd.DataFrame(rows, columns=["of", "nth", "release", "deadline", "slot"]).astype({"of": object})


def mix_sources(
    rows: DataFrame,
    weights: Mapping[str, float] | None = None,
    order: str = "doc_id",
    block_rows: int = BLOCK_ROWS,
    range_slots: int = RANGE_SLOTS,
) -> DataFrame:
    """``row, block, release, deadline, slot, position`` for every row of ``rows``.

    ``row`` holds the columns as they are; sorting by ``position`` gives the mixed order. Blocks are
    formed in the order of a hash of the column ``order``. ``weights`` maps sources to positive weights;
    sources it lacks, and all by default, weigh their number of rows to the power SIZE_POWER. Rows
    without a source form a source of their own. No row is dropped or repeated, repeated rows
    are kept, and an empty table gives no rows. The driver holds the shares of each phase.
    """
    spark = rows.sparkSession
    # A leading sign keeps a null source apart from an empty name.
    group = F.coalesce(F.concat(F.lit("="), F.col("row.source")), F.lit(""))
    held = rows.select(F.struct("*").alias("row")).withColumn("group", group)
    sizes = {r["group"]: r["n"] for r in held.groupBy("group").agg(F.count("*").alias("n")).collect()}
    given = {f"={s}": w for s, w in (weights or {}).items()}
    plan = phases(
        {s: -(-n // block_rows) for s, n in sizes.items()},
        {s: given.get(s, n**SIZE_POWER) for s, n in sizes.items()},
    )
    ranges = (
        spark.createDataFrame(
            [(begin, length, list(shares), list(shares.values()), list(placed.values())) for begin, length, shares, placed in plan],
            "begin long, length long, names array<string>, shares array<long>, placed array<long>",
        )
        .withColumn("first", F.explode(F.sequence(F.lit(0).cast("long"), F.col("length") - 1, F.lit(range_slots).cast("long"))))
        .select("begin", "first", F.least("length", F.col("first") + range_slots).alias("stop"), "names", "shares", "placed")
        .repartition(shuffle_partitions(spark))
    )
    slots = ranges.mapInPandas(_slots, "of string, nth long, release long, deadline long, slot long")
    ranked = numbered(held, "group", F.struct(F.xxhash64(f"row.{order}"), F.col(f"row.{order}")))
    blocks = ranked.withColumn("block", F.floor(F.col("index") / block_rows))
    # The slots grow with the rows, which their plan does not show, so they must not be broadcast.
    here = (F.col("group") == F.col("of")) & (F.col("block") == F.col("nth"))
    return blocks.join(slots.hint("merge"), here).select(
        "row",
        "block",
        "release",
        "deadline",
        "slot",
        (F.col("slot") * block_rows + F.col("index") % block_rows).alias("position"),
    )
