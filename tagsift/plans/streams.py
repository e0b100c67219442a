"""Streaming jobs run over a table folder until every row has arrived.

Each function streams the folder's table with an available-now trigger
(all data present at start, in micro-batches), keeps its checkpoint and
outputs in a fresh folder under the shared checkpoint folder, waits for
the stream to finish, and returns the job's final table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tagsift.sources.tables import read_articles, read_stop_words, table_path
from tagsift.sources.workspace import fresh_path
from tagsift.streaming import article_store, bursts, jobs


def stream_source(data_dir: str, name: str) -> str:
    """A file-stream source path for one table of the folder.

    A file source streams a directory or a glob; a one-file table is named
    by a glob that matches exactly that file.
    """
    path = table_path(data_dir, name)
    return path[:-1] + "[" + path[-1] + "]"


def _finish(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def stream_tag_distribution_query(spark: SparkSession, data_dir: str) -> DataFrame:
    out = fresh_path(spark, "streams", "tag_distribution")
    _finish(jobs.start_tag_distribution(spark, stream_source(data_dir, "articles"), out))
    return jobs.read_tag_distribution(spark, out)


def stream_tag_word_counts_query(spark: SparkSession, data_dir: str) -> DataFrame:
    out = fresh_path(spark, "streams", "tag_word_counts")
    stop_words = read_stop_words(spark, data_dir)
    _finish(jobs.start_tag_word_counts(spark, stream_source(data_dir, "articles"), stop_words, out))
    return jobs.read_tag_word_counts(spark, out)


def stream_daily_tag_counts_query(spark: SparkSession, data_dir: str) -> DataFrame:
    out = fresh_path(spark, "streams", "daily_tag_counts")
    _finish(jobs.start_daily_tag_counts(spark, stream_source(data_dir, "articles"), out))
    return jobs.read_daily_tag_counts(spark, out)


def stream_tag_first_seen_query(spark: SparkSession, data_dir: str) -> DataFrame:
    out = fresh_path(spark, "streams", "tag_first_seen")
    _finish(jobs.start_tag_first_seen(spark, stream_source(data_dir, "articles"), out))
    return jobs.read_tag_first_seen(spark, out)


def stream_merge_article_changes_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored article table once every change has been merged into it."""
    out = fresh_path(spark, "streams", "merge_article_changes")
    source = stream_source(data_dir, "article_changes")
    _finish(article_store.start_merge_changes(spark, source, out, read_articles(spark, data_dir)))
    return article_store.read_merged_articles(spark, out)


def stream_refresh_scores_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rankings after the last change, kept current by counting changed articles only."""
    out = fresh_path(spark, "streams", "refresh_scores")
    articles, stop_words = read_articles(spark, data_dir), read_stop_words(spark, data_dir)
    source = stream_source(data_dir, "article_changes")
    _finish(article_store.start_refresh_scores(spark, source, out, articles, stop_words))
    return article_store.read_current_scores(spark, out)


def stream_tag_bursts_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every week in which a tag got far more articles than in the four weeks before."""
    out = fresh_path(spark, "streams", "tag_bursts")
    # A stored table isn't in the order of fetching, so one batch takes all of its files.
    _finish(bursts.start_tag_bursts(spark, stream_source(data_dir, "articles"), out, files_per_batch=2**31 - 1))
    return bursts.read_tag_bursts(spark, out, ended=True)
