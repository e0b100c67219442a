"""Structured Streaming jobs over arriving articles and changes.

Every job keeps its progress in a checkpoint folder, so stopping and
restarting at any point neither loses nor double-counts a row. Sinks are
written per micro-batch under the batch id (``batch=<id>``) with overwrite,
so a batch that Spark re-runs after a failure replaces its own output and
the sink stays exactly-once.

Two sink shapes are used:

- an *update log*: a stateful aggregation in update mode emits the new
  value of every key it changed; the latest value per key is the result.
- *per-batch partials*: a stateless aggregate of each batch; the result is
  the sum over batches.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tagsift.functions.arrays import explode_rows
from tagsift.functions.text import fold_tag
from tagsift.operators.articles import prepare_articles, stop_word_list, tagged_rows
from tagsift.operators.scoring import tag_word_terms
from tagsift.sources.tables import ARTICLES_SCHEMA, CHANGES_SCHEMA

ON_TIME_SECONDS = 7 * 24 * 3600


# Files a micro-batch takes at most; a backlog is worked off in few batches.
FILES_PER_BATCH = 10_000


def article_stream(spark: SparkSession, path: str, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Articles arriving as Parquet files under ``path``."""
    return (
        spark.readStream.schema(ARTICLES_SCHEMA)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(path)
    )


def change_stream(spark: SparkSession, path: str, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Change events arriving as Parquet files under ``path``."""
    return (
        spark.readStream.schema(CHANGES_SCHEMA)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(path)
    )


def _batch_writer(path: str) -> Callable[[DataFrame, int], None]:
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{path}/batch={batch_id}")

    return write


def _start(
    stream: DataFrame,
    checkpoint: str,
    sink: Callable[[DataFrame, int], None],
    mode: str,
    available_now: bool,
) -> StreamingQuery:
    writer = stream.writeStream.outputMode(mode).option("checkpointLocation", checkpoint)
    writer = writer.foreachBatch(sink)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime="5 seconds"
    )
    return writer.start()


def latest_per_key(spark: SparkSession, log: str, keys: list[str], values: list[str]) -> DataFrame:
    """Current values of an update log: for each key, the row of its latest batch."""
    rows = spark.read.parquet(log)
    latest = F.max_by(F.struct(*values), F.col("batch"))
    return rows.groupBy(*keys).agg(latest.alias("_v")).select(*keys, "_v.*")


def sum_of_batches(spark: SparkSession, path: str, keys: list[str], values: list[str]) -> DataFrame:
    """Totals of per-batch partial counts."""
    rows = spark.read.parquet(path)
    return rows.groupBy(*keys).agg(*[F.sum(v).alias(v) for v in values])


# Tag distribution ----------------------------------------------------------


def start_tag_distribution(
    spark: SparkSession, source: str, out: str, available_now: bool = True
) -> StreamingQuery:
    """Running tagged-row counts per tag spelling; the table ``out/current`` is
    rewritten after every batch with all counts (a small table, one row per tag)."""
    counts = tagged_rows(prepare_articles(article_stream(spark, source))).groupBy("tag").agg(
        F.count(F.lit(1)).alias("count")
    )

    def sink(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out}/current")

    return _start(counts, f"{out}/_checkpoint", sink, "complete", available_now)


def read_tag_distribution(spark: SparkSession, out: str) -> DataFrame:
    return spark.read.parquet(f"{out}/current")


# Tag word counts -----------------------------------------------------------


def start_tag_word_counts(
    spark: SparkSession, source: str, stop_words, out: str, available_now: bool = True
) -> StreamingQuery:
    """Running (tag, word) totals, uncapped, as per-batch partials under ``out/partials``.

    Counts add up, so each micro-batch aggregates its own rows (map-side
    partial aggregation, then one shuffle on (tag, word)) and writes the
    result under its batch id; the totals are the sums over batches. No
    state store has to hold every (tag, word) key, a set that grows with
    the vocabulary times the tags. Inside the sink a batch is a static
    DataFrame, so a batch whose files give few splits is spread over the
    cores before the text work. The stop list is read once, at start.
    """
    words = stop_word_list(stop_words)

    def sink(batch: DataFrame, batch_id: int) -> None:
        terms = tag_word_terms(prepare_articles(batch), words, marker=False)
        totals = terms.groupBy("tag", "word").agg(
            F.sum("tf").alias("total_count"), F.count(F.lit(1)).alias("n_rows")
        )
        totals.write.mode("overwrite").parquet(f"{out}/partials/batch={batch_id}")

    return _start(article_stream(spark, source), f"{out}/_checkpoint", sink, "append", available_now)


def read_tag_word_counts(spark: SparkSession, out: str) -> DataFrame:
    return sum_of_batches(spark, f"{out}/partials", ["tag", "word"], ["total_count", "n_rows"])


# Daily tag counts ----------------------------------------------------------


def on_time(published: Column, fetched_at: Column) -> Column:
    """Published is known and the article was fetched within 7 days of it."""
    lag = F.unix_micros(fetched_at) - F.unix_micros(published)
    return published.isNotNull() & (lag <= F.lit(ON_TIME_SECONDS * 1_000_000))


def utc_day(ts: Column) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def start_daily_tag_counts(
    spark: SparkSession, source: str, out: str, available_now: bool = True
) -> StreamingQuery:
    """Per-batch partial counts of on-time tagged rows per (day, tag), and of late rows.

    On-time partials go to ``out/daily``; late rows (published unknown or
    fetched more than 7 days after it) are counted per batch in ``out/late``.
    """
    arts = prepare_articles(article_stream(spark, source), keep=["published", "fetched_at"])
    flagged = arts.withColumn("_on_time", on_time(F.col("published"), F.col("fetched_at")))

    def sink(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        good = batch.where("_on_time")
        tagged = explode_rows(good, "tags", "tag", "published").select(
            utc_day(F.col("published")).alias("day"), fold_tag(F.col("tag")).alias("tag")
        )
        tagged.groupBy("day", "tag").agg(F.count(F.lit(1)).alias("tagged_rows")).write.mode(
            "overwrite"
        ).parquet(f"{out}/daily/batch={batch_id}")
        late = batch.where(~F.col("_on_time")).agg(
            F.count(F.lit(1)).alias("late_rows"),
            F.coalesce(F.sum(F.size("tags")), F.lit(0)).cast("bigint").alias("late_tagged_rows"),
        )
        late.write.mode("overwrite").parquet(f"{out}/late/batch={batch_id}")
        batch.unpersist()

    return _start(flagged, f"{out}/_checkpoint", sink, "append", available_now)


def read_daily_tag_counts(spark: SparkSession, out: str) -> DataFrame:
    return sum_of_batches(spark, f"{out}/daily", ["day", "tag"], ["tagged_rows"])


def read_late_rows(spark: SparkSession, out: str) -> DataFrame:
    rows = spark.read.parquet(f"{out}/late")
    return rows.agg(
        F.sum("late_rows").cast("bigint").alias("late_rows"),
        F.sum("late_tagged_rows").cast("bigint").alias("late_tagged_rows"),
    )


# Tag first seen ------------------------------------------------------------


def start_tag_first_seen(
    spark: SparkSession, source: str, out: str, available_now: bool = True
) -> StreamingQuery:
    """Per lower-cased tag: earliest publication, its smallest article id, tagged rows.

    A stateful aggregation (one state row per tag) in update mode; a late
    row with an earlier publication time moves ``first_published`` back.
    """
    arts = prepare_articles(article_stream(spark, source), keep=["published"]).where(
        F.col("published").isNotNull()
    )
    tagged = explode_rows(arts, "tags", "tag", "article_id", "published").select(
        fold_tag(F.col("tag")).alias("tag"), "published", "article_id"
    ).where(F.col("tag").isNotNull())
    first = tagged.groupBy("tag").agg(
        F.min(F.struct("published", "article_id")).alias("_first"),
        F.count(F.lit(1)).alias("tagged_rows"),
    ).select(
        "tag",
        F.col("_first.published").alias("first_published"),
        F.col("_first.article_id").alias("first_article_id"),
        "tagged_rows",
    )
    return _start(first, f"{out}/_checkpoint", _batch_writer(f"{out}/log"), "update", available_now)


def read_tag_first_seen(spark: SparkSession, out: str) -> DataFrame:
    return latest_per_key(
        spark, f"{out}/log", ["tag"], ["first_published", "first_article_id", "tagged_rows"]
    )
