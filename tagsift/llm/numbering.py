"""Numbering rows within groups of any size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tagsift.llm.tables import shuffle_partitions


def numbered(rows: DataFrame, key: str, order: Column, name: str = "index") -> DataFrame:
    """``rows`` with ``name``: 0, 1, 2, ... within each value of ``key``, without gaps.

    A group is dealt into buckets by a hash of ``order``, numbered within each, and moved up by the
    sizes of the buckets before, so no task sees more than one bucket of a group. ``key`` must not be
    null, and ``rows`` must give the same rows each time it is read.
    """
    bucket = F.pmod(F.xxhash64(order), F.lit(shuffle_partitions(rows.sparkSession))).cast("int")
    dealt = rows.withColumn("_bucket", bucket).withColumn("_order", order)
    before = Window.partitionBy(key).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    sizes = dealt.groupBy(key, "_bucket").agg(F.count("*").alias("_n"))
    begins = sizes.select(key, "_bucket", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_begin"))
    own = F.row_number().over(Window.partitionBy(key, "_bucket").orderBy("_order")) - 1
    return (
        dealt.withColumn("_own", own)
        .join(begins, [key, "_bucket"])
        .withColumn(name, F.col("_begin") + F.col("_own"))
        .drop("_bucket", "_order", "_own", "_begin")
    )
