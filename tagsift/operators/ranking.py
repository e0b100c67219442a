"""Rank each tag's words by a score, and keep the top k.

Ranks are dense positions 1, 2, ... inside each tag (the null tag is a group
of its own), by descending score, ties broken by ascending word, so every
rank is reproducible. TF-IDF scores are compared after rounding to 6
decimals, which keeps ranks stable across engines and partitionings; the
reported score is not rounded.

A ``rank <= k`` filter on ``row_number`` plans as a WindowGroupLimit, which
keeps only each tag's top k per partition before the shuffle, so a hot tag
costs k rows per partition rather than all its words.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TFIDF_DECIMALS = 6


def _rank(df: DataFrame, key: Column, rank_col: str = "rank") -> DataFrame:
    w = Window.partitionBy("tag").orderBy(key.desc(), F.col("word").asc())
    return df.withColumn(rank_col, F.row_number().over(w).cast("int"))


def rank_by_count(stats: DataFrame, k: int | None = None) -> DataFrame:
    """``tag, word, total_count, rank`` by descending total_count, then word."""
    ranked = _rank(stats.select("tag", "word", "total_count"), F.col("total_count"))
    return ranked.where(F.col("rank") <= k) if k is not None else ranked


def rank_by_tfidf(tfidf: DataFrame, k: int | None = None) -> DataFrame:
    """``word_index, tag, total_tfidf, word, rank`` by rounded mean TF-IDF, then word."""
    key = F.round(F.col("total_tfidf"), TFIDF_DECIMALS)
    ranked = _rank(tfidf.select("word_index", "tag", "total_tfidf", "word"), key)
    return ranked.where(F.col("rank") <= k) if k is not None else ranked
