"""A stored article table that a stream of changes is merged into, and scores that follow it.

The table is dealt into buckets by a hash of ``article_id``. A micro-batch rewrites only the buckets that its
changes touch, as a new version named after the batch; a reader takes the latest version of each
bucket. Versions of earlier batches are never altered, so a batch that is run again after a failure starts from
the same rows and replaces its own output. Deleted articles stay as rows marked so, and a late older change can't
bring them back.

The scores follow from one sum per tag and word. For an article that changes, its old words are taken out of the
sums and its new words are added, so no other article is tokenised again.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tagsift.operators.analysis import rank_both
from tagsift.operators.articles import prepare_articles, stop_word_list
from tagsift.operators.changes import change_state
from tagsift.operators.scoring import raw_tag_word_stats, score_stats
from tagsift.sources.tables import ARTICLE_COLUMNS
from tagsift.sources.workspace import checkpointed
from tagsift.streaming.jobs import _start, change_stream

BUCKET_ARTICLES = 100_000
# The version of the table before any batch.
FIRST_VERSION = -1
CHANGED_COLUMNS = ["title", "text", "tags"]
MERGED_COLUMNS = [*ARTICLE_COLUMNS, "change_id", "updated_at"]


def _exists(spark: SparkSession, path: str) -> bool:
    try:
        spark.read.parquet(path)
    except AnalysisException as error:
        # Only a table that was never written is missing; any other failure must stop the job.
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return False
    return True


class ArticleStore:
    """Articles with the latest change of each, in folders ``version=<batch>/bucket=<n>`` under ``path``."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path

    def create(self, articles: DataFrame, buckets: int | None = None) -> None:
        """Store the articles, each ``article_id`` once, unless a finished table is there already."""
        if _exists(self.spark, f"{self.path}/buckets"):
            return
        buckets = buckets or max(1, -(-articles.count() // BUCKET_ARTICLES))
        # Copies of an article meet in its bucket, so the texts are moved once.
        rows = self._dealt(articles.select(*ARTICLE_COLUMNS), buckets).dropDuplicates(["bucket", "article_id"]).select(
            "*",
            F.lit(None).cast("long").alias("change_id"),
            F.lit(None).cast("timestamp").alias("updated_at"),
            F.lit("upsert").alias("op"),
        )
        self._write(rows, FIRST_VERSION)
        # Written last, so a table with a number of buckets is complete.
        self.spark.createDataFrame([(buckets,)], "buckets int").coalesce(1).write.mode("overwrite").parquet(f"{self.path}/buckets")

    @property
    def buckets(self) -> int:
        return self.spark.read.parquet(f"{self.path}/buckets").first()[0]

    @staticmethod
    def _bucket(buckets: int) -> Column:
        return F.pmod(F.xxhash64("article_id"), F.lit(buckets)).cast("int")

    def _dealt(self, rows: DataFrame, buckets: int) -> DataFrame:
        return rows.withColumn("bucket", self._bucket(buckets)).repartition("bucket")

    def _write(self, dealt: DataFrame, version: int) -> None:
        dealt.write.mode("overwrite").partitionBy("bucket").parquet(f"{self.path}/rows/version={version}")

    def rows(self, before: int | None = None, touched: list[int] | None = None) -> DataFrame:
        """The stored rows as they were before a batch; of the ``touched`` buckets only, if given."""
        root = f"{self.path}/rows"
        versions = self.spark.read.parquet(root).select("version", "bucket").distinct()
        if before is not None:
            versions = versions.where(F.col("version") < before)
        # One row per bucket.
        latest = versions.groupBy("bucket").agg(F.max("version")).collect()
        paths = [f"{root}/version={v}/bucket={b}" for b, v in latest if touched is None or b in touched]
        if not paths:
            return self.spark.read.parquet(root).where("false").drop("version", "bucket")
        return self.spark.read.option("basePath", root).parquet(*paths).drop("version", "bucket")

    def merge(self, changes: DataFrame, batch_id: int) -> DataFrame:
        """Merge a batch of change events in; returns the articles that it changed.

        These have the new ``op, title, text, tags`` and, in ``old``, the stored row if there was one. An event counts if it
        is later than the article's stored change by ``changed_at``, then ``change_id``.
        """
        buckets = self.buckets
        events = checkpointed(change_state(changes))
        touched = {row[0] for row in events.select(self._bucket(buckets)).distinct().collect()}
        stored = self.rows(batch_id, sorted(touched))
        old = stored.select("article_id", F.struct(*[c for c in stored.columns if c != "article_id"]).alias("old"))
        later = F.struct("updated_at", "change_id") > F.struct("old.updated_at", "old.change_id")
        changed = checkpointed(events.join(old, "article_id", "left").where(F.col("old.change_id").isNull() | later))
        new = changed.select(
            "article_id", *[(F.col(c) if c in CHANGED_COLUMNS else F.col(f"old.{c}")).alias(c) for c in ARTICLE_COLUMNS if c != "article_id"],
            "change_id", "updated_at", "op",
        )
        # New rows replace old ones where they meet in a bucket, so the texts are moved once. Rows without an id replace none.
        both = self._dealt(stored.withColumn("_new", F.lit(False)).unionByName(new.withColumn("_new", F.lit(True))), buckets)
        same = Window.partitionBy("bucket", "article_id", F.when(F.col("article_id").isNull(), F.col("_new")))
        latest = both.withColumn("_place", F.row_number().over(same.orderBy(F.desc("_new")))).where("_place = 1")
        self._write(latest.drop("_new", "_place"), batch_id)
        return changed


def start_merge_changes(
    spark: SparkSession, source: str, out: str, articles: DataFrame, buckets: int | None = None, available_now: bool = True
) -> StreamingQuery:
    """Merge arriving changes into the article table stored under ``out``, which begins as ``articles``."""
    store = ArticleStore(spark, f"{out}/articles")
    store.create(articles, buckets)

    def sink(batch: DataFrame, batch_id: int) -> None:
        ArticleStore(batch.sparkSession, store.path).merge(batch, batch_id)

    return _start(change_stream(spark, source), f"{out}/_checkpoint", sink, "append", available_now)


def read_merged_articles(spark: SparkSession, out: str) -> DataFrame:
    """The current articles, with ``change_id`` and ``updated_at`` of the change that gave them their text."""
    return ArticleStore(spark, f"{out}/articles").rows().where("op = 'upsert'").select(*MERGED_COLUMNS)


def stats_delta(changed: DataFrame, stop_words) -> DataFrame:
    """What changed articles add to the (tag, word) sums, and take out of them as negative numbers."""
    after = changed.where("op = 'upsert'").select("article_id", "text", "tags")
    before = changed.where("old.op = 'upsert'").select("article_id", "old.text", "old.tags")
    added, removed = (raw_tag_word_stats(prepare_articles(rows), stop_words) for rows in (after, before))
    return added.unionByName(removed.withColumns({c: -F.col(c) for c in ("total_count", "n_rows")}))


def start_refresh_scores(
    spark: SparkSession, source: str, out: str, articles: DataFrame, stop_words, buckets: int | None = None, available_now: bool = True
) -> StreamingQuery:
    """Keep the rankings of ``articles`` current while changes arrive.

    Every batch writes the sums per tag and word and the rankings that follow from them, under its number.
    """
    words = stop_word_list(stop_words)
    store = ArticleStore(spark, f"{out}/articles")
    store.create(articles, buckets)

    def write(stats: DataFrame, version: int) -> None:
        path = f"{out}/stats/version={version}"
        stats.write.mode("overwrite").parquet(path)
        ranked = rank_both(score_stats(stats.sparkSession.read.parquet(path)).stats)
        ranked.write.mode("overwrite").parquet(f"{out}/rankings/version={version}")

    if not _exists(spark, f"{out}/begun"):
        write(raw_tag_word_stats(prepare_articles(store.rows(before=0)), words), FIRST_VERSION)
        # Written last, so that a start cut short is made up for.
        spark.range(1).write.mode("overwrite").parquet(f"{out}/begun")

    def sink(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        changed = ArticleStore(session, store.path).merge(batch, batch_id)
        before = _latest(session, f"{out}/stats", batch_id)
        sums = before.unionByName(stats_delta(changed, words)).groupBy("tag", "word").agg(
            F.sum("total_count").alias("total_count"), F.sum("n_rows").alias("n_rows")
        )
        write(sums.where("n_rows > 0"), batch_id)

    return _start(change_stream(spark, source), f"{out}/_checkpoint", sink, "append", available_now)


def _latest(spark: SparkSession, path: str, before: int | None = None) -> DataFrame:
    """The latest version of a table written whole by each batch."""
    versions = spark.read.parquet(path).select("version").distinct()
    if before is not None:
        versions = versions.where(F.col("version") < before)
    return spark.read.parquet(f"{path}/version={versions.agg(F.max('version')).first()[0]}")


def read_current_scores(spark: SparkSession, out: str) -> DataFrame:
    """``tag, word, word_index, total_count, count_rank, total_tfidf, tfidf_rank`` after the last batch."""
    return _latest(spark, f"{out}/rankings")
