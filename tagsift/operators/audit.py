"""Validation and housekeeping over raw articles.

Classifies each raw row by what scoring will do with it, quarantines the
rows it cannot score, and reports shapes, subsets and duplicated texts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagsift.functions.tags import LIST, TUPLE, parse_tags
from tagsift.sources.workspace import fresh_path

NULL_TEXT, NULL_TAGS, EMPTY = "null_text", "null_tags", "empty"


def table_shape(df: DataFrame) -> DataFrame:
    """``row_count`` (every row, copies included) and ``column_count``."""
    return df.agg(F.count(F.lit(1)).alias("row_count")).select(
        "row_count", F.lit(len(df.columns)).cast("int").alias("column_count")
    )


def classify_articles(articles: DataFrame) -> DataFrame:
    """Add ``parsed`` (array), ``status`` and ``outcome`` to every raw row.

    ``outcome`` is the first that applies of ``null_text``, ``null_tags``,
    ``malformed``, ``not_list``, ``empty`` (a list or tuple without
    elements), else the literal's kind, ``list`` or ``tuple``.
    """
    p = parse_tags(F.col("tags"))
    staged = articles.withColumn("_p", p)
    parsed = F.coalesce(F.col("_p.tags"), F.array().cast("array<string>"))
    status = F.col("_p.status")
    outcome = (
        F.when(F.col("text").isNull(), NULL_TEXT)
        .when(F.col("tags").isNull(), NULL_TAGS)
        .when(status.isin(LIST, TUPLE) & (F.size(parsed) == 0), EMPTY)
        .otherwise(status)
    )
    return staged.withColumn("parsed", parsed).withColumn("status", status).withColumn(
        "outcome", outcome
    ).drop("_p")


def tag_literal_audit(articles: DataFrame) -> DataFrame:
    """``outcome, row_count, null_elements, kept`` per outcome class."""
    classified = classify_articles(articles)
    nulls = F.when(
        F.col("status").isin(LIST, TUPLE),
        F.size(F.filter("parsed", lambda t: t.isNull())),
    ).otherwise(0)
    return classified.groupBy("outcome").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.sum(nulls).cast("bigint").alias("null_elements"),
        F.col("outcome").isin(LIST, TUPLE).alias("kept"),
    )


def ingest(articles: DataFrame) -> DataFrame:
    """Every raw row with ``accepted`` and ``reason`` (null when accepted).

    Accepted rows are exactly those that yield tagged rows: non-null text and
    a list or tuple literal with at least one element.
    """
    classified = classify_articles(articles)
    accepted = F.col("outcome").isin(LIST, TUPLE)
    return classified.withColumn("accepted", accepted).withColumn(
        "reason", F.when(~accepted, F.col("outcome"))
    )


def first_rows(df: DataFrame, order_by: str = "article_id", n: int = 5000) -> DataFrame:
    """The first ``n`` rows by ``order_by`` (copies count as rows); a prefix, not a sample.

    A plain ``orderBy().limit(n)`` merges every partition's top ``n`` in one
    task, which grows with the number of partitions. Here a cut-off key is
    found first on the key column alone (a quantile sketch, confirmed by an
    exact count and widened until at least ``n`` rows fall at or below it),
    so only about ``n`` candidate rows reach the final top-n. Copies share
    the key and are identical, so ties cannot change the result.
    """
    key = F.col(order_by)
    keys = df.select(key.alias("_k")).where(F.col("_k").isNotNull())
    total = keys.count()
    if total > n:
        fraction = n / total
        cut = None
        while fraction < 1.0:
            fraction = min(1.0, fraction * 1.05 + 1.0 / total)
            cut = keys.agg(F.percentile_approx("_k", fraction, 100_000)).first()[0]
            if keys.where(F.col("_k") <= cut).count() >= n:
                break
            cut = None
        if cut is not None:
            df = df.where(key <= F.lit(cut))
    return df.orderBy(key.asc_nulls_last()).limit(n)


def duplicate_texts(articles: DataFrame) -> DataFrame:
    """Texts found under two or more article ids: ``text, article_ids, id_count, row_count``.

    A first pass groups only text hashes (96 bits) and ids, so candidates are found without moving any
    text. They are written as a table, whose size Spark knows: while they are few they are broadcast, and
    only the texts of candidate groups reach the final grouping, which compares texts exactly.
    """
    keyed = articles.where(F.col("text").isNotNull()).select(
        F.xxhash64("text").alias("_h1"), F.hash("text").alias("_h2"), "text", "article_id"
    )
    candidates = (
        keyed.groupBy("_h1", "_h2")
        .agg(F.countDistinct("article_id").alias("_ids"))
        .where(F.col("_ids") >= 2)
        .select("_h1", "_h2")
    )
    path = fresh_path(articles.sparkSession, "duplicate-hashes")
    candidates.write.parquet(path)
    rows = keyed.join(articles.sparkSession.read.parquet(path), ["_h1", "_h2"], "left_semi")
    groups = rows.groupBy("_h1", "_h2", "text").agg(
        F.array_sort(F.collect_set("article_id")).alias("article_ids"),
        F.count(F.lit(1)).alias("row_count"),
    )
    return groups.where(F.size("article_ids") >= 2).select(
        "text", "article_ids", F.size("article_ids").cast("int").alias("id_count"), "row_count"
    )
