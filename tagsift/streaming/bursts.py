"""Tags that suddenly get far more articles than in the weeks before, from the stream of fetched articles.

Each micro-batch adds its counts per week and tag to a table. A week is over when an article of a later week
arrives; its bursts are then found from the counts of that week and the four before it. Batches write under
their own number and read those of earlier ones only, so a batch that is run again replaces its own output.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tagsift.functions.tags import parse_tags
from tagsift.functions.text import fold_tag
from tagsift.streaming.jobs import FILES_PER_BATCH, _start, article_stream, utc_day

WEEKS_BEFORE = 4
MIN_ARTICLES = 5
# A burst has at least three times the average of the weeks before.
TIMES_AVERAGE = 3
# Copies of an article are recognised when they arrive within this time of each other.
COPIES_WITHIN = "7 days"
COUNTS_SCHEMA = "week date, tag string, articles bigint, batch bigint"
BURSTS_SCHEMA = "week date, tag string, articles bigint, before bigint"


def week_of(time: Column) -> Column:
    """The Monday of a timestamp's week in UTC."""
    day = utc_day(time)
    return F.date_sub(day, F.weekday(day))


def find_bursts(counts: DataFrame) -> DataFrame:
    """``week, tag, articles, before`` of every burst in ``week, tag, articles`` counts, which may be in parts.

    Rows with a null tag only show that a week had articles. The first four weeks have no
    bursts, since what came before them isn't known.
    """
    weekly = counts.groupBy("week", "tag").agg(F.sum("articles").alias("articles")).where(F.col("tag").isNotNull())
    earlier = Window.partitionBy("tag").orderBy(F.unix_date("week")).rangeBetween(-7 * WEEKS_BEFORE, -1)
    known = weekly.withColumn("before", F.coalesce(F.sum("articles").over(earlier), F.lit(0).cast("bigint")))
    start = counts.agg(F.date_add(F.min("week"), 7 * WEEKS_BEFORE).alias("_start"))
    burst = (F.col("articles") >= MIN_ARTICLES) & (WEEKS_BEFORE * F.col("articles") >= TIMES_AVERAGE * F.col("before"))
    return known.where(burst).join(F.broadcast(start), F.col("week") >= F.col("_start")).drop("_start").select(
        "week", "tag", "articles", "before"
    )


def start_tag_bursts(
    spark: SparkSession, source: str, out: str, available_now: bool = True, files_per_batch: int = FILES_PER_BATCH
) -> StreamingQuery:
    """Report each burst once, under ``out/bursts``, when its week is over.

    Files must arrive in the order in which their articles were fetched. A backlog in any other order gives
    the right result if one batch takes all of it.
    """
    rows = article_stream(spark, source, files_per_batch)
    # Rows without text count for no tag, but still show which weeks the stream covers.
    tags = F.when(F.col("has_text"), F.filter(F.transform(parse_tags(F.col("tags")).tags, fold_tag), lambda t: t.isNotNull()))
    once = (
        rows.select("article_id", "fetched_at", "tags", F.col("text").isNotNull().alias("has_text"))
        .withWatermark("fetched_at", COPIES_WITHIN)
        .dropDuplicatesWithinWatermark(["article_id"])
        .select(week_of(F.col("fetched_at")).alias("week"), F.array_distinct(tags).alias("tags"))
    )

    def sink(batch: DataFrame, batch_id: int) -> None:
        tagged = batch.select("week", F.explode_outer("tags").alias("tag"))
        counts = tagged.groupBy("week", "tag").agg(F.count(F.lit(1)).alias("articles"))
        counts.write.mode("overwrite").parquet(f"{out}/counts/batch={batch_id}")
        known = read_weekly_counts(batch.sparkSession, out).where(F.col("batch") <= batch_id)
        newest = known.agg(F.max("week"), F.max(F.when(F.col("batch") < batch_id, F.col("week")))).first()
        # The newest week of earlier batches was still open then; without one, all weeks are new.
        over = (F.col("week") < F.lit(newest[0])) & (F.lit(newest[1] is None) | (F.col("week") >= F.lit(newest[1])))
        find_bursts(known).where(over).write.mode("overwrite").parquet(f"{out}/bursts/batch={batch_id}")

    return _start(once, f"{out}/_checkpoint", sink, "append", available_now)


def read_weekly_counts(spark: SparkSession, out: str) -> DataFrame:
    """Articles per week and tag, in parts: one per batch."""
    return spark.read.schema(COUNTS_SCHEMA).parquet(f"{out}/counts")


def read_tag_bursts(spark: SparkSession, out: str, ended: bool = False) -> DataFrame:
    """All bursts reported so far; with ``ended``, those of the newest week too, as no more articles will come."""
    reported = spark.read.schema(BURSTS_SCHEMA).parquet(f"{out}/bursts").drop("batch")
    if not ended:
        return reported
    counts = read_weekly_counts(spark, out)
    newest = counts.agg(F.max("week").alias("week"))
    return reported.unionByName(find_bursts(counts).join(F.broadcast(newest), "week", "left_semi"))
