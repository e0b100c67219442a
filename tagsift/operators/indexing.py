"""Dense, ordered row numbers without a single-task bottleneck.

``row_number()`` over an un-partitioned window, or ``orderBy().limit(k)``,
sends every candidate row (or every partition's top k) to one task. Here the
rows are range-partitioned and sorted by a total order instead, each row
gets its partition and position, and a tiny table of partition sizes gives
every partition its starting offset. Only that table, one row per
partition, is ever handled by a single task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tagsift.sources.workspace import checkpointed

_POSITION_BITS = 33


def index_by_order(
    df: DataFrame,
    order: list[Column],
    index_col: str = "index",
    limit: int | None = None,
) -> DataFrame:
    """Add ``index_col`` = 0, 1, 2, ... in ``order``, keeping rows with index < ``limit``.

    ``order`` must be a total order (ties broken down to a unique key), or the
    numbering is not reproducible. The sorted, numbered rows are checkpointed
    to the session's checkpoint folder, so recomputing after a lost executor
    cannot re-cut partitions and change the numbers.
    """
    ordered = df.orderBy(*order).withColumn("_row_id", F.monotonically_increasing_id())
    ordered = checkpointed(ordered)
    part = F.shiftright(F.col("_row_id"), _POSITION_BITS)
    pos = F.col("_row_id").bitwiseAND(F.lit((1 << _POSITION_BITS) - 1))
    sizes = ordered.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    if limit is not None:
        offsets = offsets.where(F.col("_offset") < limit)
    cols = [c for c in df.columns]
    indexed = ordered.join(F.broadcast(offsets), part == F.col("_part")).select(
        *cols, (F.col("_offset") + pos).alias(index_col)
    )
    if limit is not None:
        indexed = indexed.where(F.col(index_col) < limit)
    return indexed
