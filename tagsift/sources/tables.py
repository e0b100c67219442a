"""Readers for the article tables.

Every reader takes the folder that holds the tables, declares the schema
instead of inferring it, and returns a lazy DataFrame, so Catalyst prunes
columns and pushes filters into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

ARTICLES_SCHEMA = T.StructType(
    [
        T.StructField("article_id", T.LongType()),
        T.StructField("title", T.StringType()),
        T.StructField("text", T.StringType()),
        T.StructField("url", T.StringType()),
        T.StructField("authors", T.StringType()),
        T.StructField("tags", T.StringType()),
        T.StructField("published", T.TimestampType()),
        T.StructField("fetched_at", T.TimestampType()),
    ]
)

CHANGES_SCHEMA = T.StructType(
    [
        T.StructField("change_id", T.LongType()),
        T.StructField("article_id", T.LongType()),
        T.StructField("op", T.StringType()),
        T.StructField("changed_at", T.TimestampType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("title", T.StringType()),
        T.StructField("text", T.StringType()),
        T.StructField("tags", T.StringType()),
    ]
)

WORLD_ARTICLES_SCHEMA = T.StructType(
    [
        T.StructField("article_id", T.LongType()),
        T.StructField("lang", T.StringType()),
        T.StructField("text", T.StringType()),
        T.StructField("tags", T.StringType()),
        T.StructField("fetched_at", T.TimestampType()),
    ]
)

STOP_WORDS_SCHEMA = T.StructType([T.StructField("word", T.StringType())])

ARTICLE_COLUMNS = [f.name for f in ARTICLES_SCHEMA.fields]


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """The scraped articles, one row per scraped copy."""
    return spark.read.schema(ARTICLES_SCHEMA).parquet(table_path(data_dir, "articles"))


def read_article_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The change feed: upserts and deletes of articles, in arrival order."""
    return spark.read.schema(CHANGES_SCHEMA).parquet(table_path(data_dir, "article_changes"))


def read_world_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Articles of sites in several languages, one row per scraped copy."""
    return spark.read.schema(WORLD_ARTICLES_SCHEMA).parquet(table_path(data_dir, "world_articles"))


def read_stop_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stop-word list, one word per row."""
    return spark.read.schema(STOP_WORDS_SCHEMA).parquet(table_path(data_dir, "stop_words"))
