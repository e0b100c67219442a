"""CSV exchange: article exports in, report tables out, both loss-free.

Writing quotes fields that need it with ``"`` and doubles inner quotes, keeps
leading and trailing blanks, writes a null as an empty unquoted field and an
empty string as ``""``. Reading declares the schema (no inference), accepts
multi-line quoted fields, and tells ``""`` (empty string) from an empty
field (null): Spark's reader maps both to null by default, so a quoted empty
value is read as a sentinel first and turned back into ``""``.
Timestamps are written with microseconds and a UTC offset.
"""

from __future__ import annotations

from functools import reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tagsift.sources.workspace import checkpointed

TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
CORRUPT_COLUMN = "_corrupt_record"
# Stand-in for a quoted empty field while parsing; no real field holds it.
_EMPTY_SENTINEL = "\u0000\u0001empty\u0001\u0000"

_COMMON = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": TIMESTAMP_FORMAT,
}


def write_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` as CSV part files under ``path``, replacing earlier output."""
    df.write.mode("overwrite").options(**_COMMON).option("emptyValue", '""').csv(path)


def _restore_empty(df: DataFrame, schema: T.StructType) -> DataFrame:
    cols = []
    for f in schema.fields:
        c = F.col(f"`{f.name}`")
        if isinstance(f.dataType, T.StringType):
            c = F.when(c == F.lit(_EMPTY_SENTINEL), F.lit("")).otherwise(c).alias(f.name)
        cols.append(c)
    return df.select(*cols, *[c for c in df.columns if c not in schema.fieldNames()])


def read_csv(
    spark: SparkSession, path: str, schema: T.StructType, keep_corrupt: bool = False
) -> DataFrame:
    """Read CSV written by :func:`write_csv` (or any export in that dialect).

    With ``keep_corrupt`` a ``_corrupt_record`` column holds the raw text of
    rows that did not parse, so they can be counted instead of vanishing.
    """
    read_schema = schema
    if keep_corrupt:
        read_schema = T.StructType(schema.fields + [T.StructField(CORRUPT_COLUMN, T.StringType())])
    reader = (
        spark.read.schema(read_schema)
        .options(**_COMMON)
        .option("multiLine", "true")
        .option("emptyValue", _EMPTY_SENTINEL)
        .option("mode", "PERMISSIVE")
    )
    if keep_corrupt:
        reader = reader.option("columnNameOfCorruptRecord", CORRUPT_COLUMN)
    return _restore_empty(reader.csv(path), schema)


def read_report_table(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Load one written report table with its declared schema."""
    return read_csv(spark, path, schema)


COUNT_RANKING_SCHEMA = T.StructType(
    [
        T.StructField("tag", T.StringType()),
        T.StructField("word", T.StringType()),
        T.StructField("total_count", T.LongType()),
        T.StructField("rank", T.IntegerType()),
    ]
)

TFIDF_RANKING_SCHEMA = T.StructType(
    [
        T.StructField("word_index", T.IntegerType()),
        T.StructField("tag", T.StringType()),
        T.StructField("total_tfidf", T.DoubleType()),
        T.StructField("word", T.StringType()),
        T.StructField("rank", T.IntegerType()),
    ]
)

TAG_DISTRIBUTION_SCHEMA = T.StructType(
    [T.StructField("tag", T.StringType()), T.StructField("count", T.LongType())]
)


def files_by_header(spark: SparkSession, path: str) -> list[str | list[str]]:
    """The files under ``path`` in groups that begin with the same line; the path itself if all do."""
    lines = spark.read.text(path).select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("start"), "value", F.monotonically_increasing_id().alias("at")
    )
    headers = lines.where("start = 0").groupBy("file").agg(F.min_by("value", "at").alias("header"))
    groups = headers.groupBy("header").agg(F.sort_array(F.collect_list("file")).alias("files")).collect()
    return [path] if len(groups) < 2 else [[unquote(file) for file in row.files] for row in groups]


def read_articles_csv(spark: SparkSession, path: str) -> tuple[DataFrame, int]:
    """Read an article export whose columns may stand in any order, and in another one in each file.

    Columns are matched by the names in each file's header. Those that articles do not have are left out, and
    those that the export lacks are null; without ``article_id``, a hash of the row is its id, so
    copies of an article share one.

    Returns the rows and the number of rows that failed to parse; failed
    rows are kept (with nulls) and counted rather than silently dropped.
    """
    parts = [_read_alike(spark, files) for files in files_by_header(spark, path)]
    return reduce(DataFrame.unionByName, [rows for rows, _ in parts]), sum(bad for _, bad in parts)


def _read_alike(spark: SparkSession, path: str | list[str]) -> tuple[DataFrame, int]:
    """Read article exports that have the same header."""
    from tagsift.sources.tables import ARTICLES_SCHEMA

    header = spark.read.options(**_COMMON).option("multiLine", "true").csv(path).columns
    types = {f.name: f.dataType for f in ARTICLES_SCHEMA.fields}
    schema = T.StructType([T.StructField(c, types.get(c, T.StringType())) for c in header or types])
    rows = checkpointed(read_csv(spark, path, schema, keep_corrupt=True))
    bad = rows.where(F.col(CORRUPT_COLUMN).isNotNull()).count()
    known = [c for c in types if c in schema.names]
    lacking = {c: F.lit(None).cast(t) for c, t in types.items()} | {"article_id": F.xxhash64(*known)}
    return rows.select(*[F.col(c) if c in known else lacking[c].alias(c) for c in types]), bad
