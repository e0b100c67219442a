"""Array helpers that keep the optimizer from re-evaluating array producers.

A plain ``explode`` over an array column makes Catalyst infer a
``size(array) > 0`` filter and push it below the projection that built the
array, which inlines (and so repeats) the whole expression producing it,
Python UDFs included. An outer generator followed by an explicit filter on
the generated position yields the same rows without that rewrite.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def explode_rows(df: DataFrame, array: Column | str, alias: str, *keep: Column | str) -> DataFrame:
    """One row per array element (null elements kept, empty arrays give none)."""
    arr = F.col(array) if isinstance(array, str) else array
    exploded = df.select(*keep, F.posexplode_outer(arr).alias("_pos", alias))
    return exploded.where(F.col("_pos").isNotNull()).drop("_pos")
