"""Web archives (WARC files): written from pages, and read back record by record.

A record begins with a magic line and states its length, so each record leads to the
next. Tasks read parts of large files and cannot tell a record's magic line from the same
text inside a page. They therefore take every magic line as a candidate and work out where it would lead; the
chain that starts at the beginning of the file then visits the true records only. Within the part of a
file that one task reads, the task follows the chain itself; from part to part
it is followed by pointer jumping, which doubles the distance each time.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tagsift.sources.workspace import checkpointed, fresh_path

MAGIC = "WARC/1.0\r\n"
BREAK = "\r\n\r\n"
HTTP_HEADER = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8" + BREAK
# Payloads shorter than this are stored each time.
MIN_REVISIT_BYTES = 100


def _record(kind: str, payload: Column, *fields: Column) -> Column:
    length = F.octet_length(payload) + len(HTTP_HEADER)
    return F.concat(
        F.lit(f"{MAGIC}WARC-Type: {kind}\r\n"),
        *fields,
        F.lit("Content-Type: application/http; msgtype=response\r\nContent-Length: "),
        length.cast("string"),
        F.lit(BREAK + HTTP_HEADER),
        payload,
    )


def write_archives(pages: DataFrame, path: str, date: str = "2000-01-01T00:00:00Z") -> None:
    """Write one record per row of ``pages`` (``page_id, url, html``), as uncompressed WARC files.

    Of equal payloads of MIN_REVISIT_BYTES or more the one with the smallest ``page_id`` is stored, as a
    response; the others are revisits that refer to it. A null page is an empty payload, and the record of
    a page without an id has an empty one.
    """
    digest = F.sha2(F.coalesce("html", F.lit("")), 256)
    # Only ids and digests are moved to find repeats. Being written, both tables have sizes that Spark knows: while they
    # are small, it broadcasts them, and the pages themselves stay where they are.
    spark = pages.sparkSession
    large = pages.where(F.octet_length("html") >= MIN_REVISIT_BYTES).select("page_id", F.unhex(digest).alias("digest"))
    stored, repeats = fresh_path(spark, "stored-pages"), fresh_path(spark, "repeated-pages")
    firsts = large.groupBy("digest").agg(F.min("page_id").alias("first"), F.count("*").alias("n")).where("n > 1")
    firsts.drop("n").write.parquet(stored)
    revisits = large.join(spark.read.parquet(stored), "digest").where("first < page_id")
    revisits.select("page_id", "first").distinct().write.parquet(repeats)
    rows = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html"), digest.alias("digest")).join(
        spark.read.parquet(repeats), "page_id", "left"
    )
    link = F.regexp_replace(F.coalesce("url", F.lit("")), r"[\r\n]", "%0A")
    fields = [
        F.concat(F.lit("WARC-Record-ID: <urn:page:"), F.coalesce(F.col("page_id").cast("string"), F.lit("")), F.lit(">\r\n")),
        F.concat(F.lit("WARC-Target-URI: "), link, F.lit(f"\r\nWARC-Date: {date}\r\n")),
        F.concat(F.lit("WARC-Payload-Digest: sha256:"), "digest", F.lit("\r\n")),
    ]
    refers = F.concat(F.lit("WARC-Refers-To: <urn:page:"), F.col("first").cast("string"), F.lit(">\r\n"))
    record = F.when(F.col("first") < F.col("page_id"), _record("revisit", F.lit(""), *fields, refers)).otherwise(
        _record("response", F.col("html"), *fields)
    )
    rows.select(record.alias("value")).write.option("lineSep", BREAK).text(path)


def _parsed(data: bytes) -> dict:
    """What a record's text after the magic line says; ``size`` is None where it is no record."""
    head, _, body = data.partition(BREAK.encode())
    fields = dict(line.partition(b": ")[::2] for line in head.split(b"\r\n"))
    length = fields.get(b"Content-Length", b"")
    if not length.isdigit():
        return {"size": None}
    number = lambda name: x.decode() if re.fullmatch(rb"-?[0-9]{1,19}", x := fields.get(name, b"")[10:-1]) else None
    found = {
        "size": len(head) + len(BREAK) + int(length),
        "page_id": number(b"WARC-Record-ID"),
        "refers_to": number(b"WARC-Refers-To"),
        "record_type": fields.get(b"WARC-Type", b"").decode("ascii", "replace"),
    }
    if len(body) >= int(length):
        payload = body[: int(length)].partition(BREAK.encode())[2]
        found |= {"payload_bytes": len(payload), "payload_digest": hashlib.sha256(payload).hexdigest()}
    return found


FIELDS = ["page_id", "refers_to", "record_type", "payload_bytes", "payload_digest"]
# Ids stay text in pandas, which turns whole numbers into inexact ones where some are null.
FIELD_TYPES = "page_id string, refers_to string, record_type string, payload_bytes long, payload_digest string"

# Arrow takes some of the text columns that pandas puts together only as objects.
TEXT_TYPES = {name: object for name in ["file", "page_id", "refers_to", "record_type", "payload_digest"]}


def _segments(spark: SparkSession, path: str) -> DataFrame:
    """``file, part, value``: the bytes between magic lines, in file order within each part."""
    lines = spark.read.option("lineSep", MAGIC).text(path)
    return lines.select(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("part"),
        F.col("value").cast("binary").alias("value"),
    )


def _candidates(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Every magic line with its place in the part, where it leads, and where its chain leaves the part."""
    here, rows, at = None, [], 0

    def finished() -> pd.DataFrame:
        leaves: dict[int, int] = {}
        for row in reversed(rows):
            follows = row["next"]
            row["leaves"] = leaves[row["start"]] = leaves.get(follows, follows) if follows is not None else None
        found = pd.DataFrame(rows, columns=["file", "part", "start", "next", "leaves", "part_bytes", *FIELDS]).assign(part_bytes=at)
        return found.astype({c: "Int64" for c in ["next", "leaves", "payload_bytes"]} | TEXT_TYPES)

    for batch in batches:
        for file, part, value in batch.itertuples(index=False, name=None):
            if (file, part) != here:
                if rows:
                    yield finished()
                here, rows, at = (file, part), [], 0
            found = _parsed(value)
            size = found.pop("size")
            follows = None if size is None else at + size + len(BREAK) + len(MAGIC)
            rows.append({"file": file, "part": part, "start": at, "next": follows} | found)
            at += len(value) + len(MAGIC)
    if rows:
        yield finished()


def _follow(rows: pd.DataFrame) -> pd.DataFrame:
    """Of one part's candidates, those on the chain from where it enters the part."""
    rows = rows.sort_values("start")
    on, keep = set(rows.loc[rows["entered"], "start"]), []
    for start, follows in zip(rows["start"], rows["next"], strict=True):
        keep.append(start in on)
        if start in on and pd.notna(follows):
            on.add(int(follows))
    found = rows.loc[keep].drop(columns=["entered", "part", "next"]).assign(stop=rows["next"])
    return found.astype(TEXT_TYPES)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """``page_id, refers_to, record_type, payload_bytes, payload_digest`` of every record in the files.

    Size and digest are those of the stored payload. Magic lines inside payloads make no records. An empty
    id is read as null.
    """
    types = f"file string, part long, start long, next long, leaves long, part_bytes long, {FIELD_TYPES}"
    found = checkpointed(_segments(spark, path).mapInPandas(_candidates, types))
    parts = found.groupBy("file", "part").agg(F.first("part_bytes").alias("bytes"))
    earlier = parts.select("file", F.col("part").alias("_part"), F.col("bytes").alias("_bytes"))
    begins = (
        parts.join(earlier, "file")
        .groupBy("file", "part")
        .agg(F.coalesce(F.sum(F.when(F.col("_part") < F.col("part"), F.col("_bytes"))), F.lit(0)).alias("begin"))
    )
    placed = found.join(begins, ["file", "part"])
    for column in ("start", "next", "leaves"):
        placed = placed.withColumn(column, F.col(column) + F.col("begin"))
    placed = checkpointed(placed.drop("begin", "part_bytes"))
    # The text before a file's first magic line is empty; the first record starts right behind that line.
    reached = checkpointed(placed.select("file", F.lit(len(MAGIC)).cast("long").alias("start")).distinct())
    jumps = placed.where("leaves is not null").select("file", "start", F.col("leaves").alias("to"))
    while True:
        further = reached.join(jumps, ["file", "start"]).select("file", F.col("to").alias("start"))
        wider = checkpointed(reached.unionByName(further).distinct())
        if wider.count() == reached.count():
            break
        reached = wider
        onward = jumps.select("file", F.col("start").alias("to"), F.col("to").alias("_to"))
        jumps = checkpointed(
            jumps.join(onward, ["file", "to"], "left").select("file", "start", F.coalesce("_to", "to").alias("to"))
        )
    entries = reached.withColumn("entered", F.lit(True))
    records = checkpointed(
        placed.drop("leaves")
        .join(entries, ["file", "start"], "left")
        .withColumn("entered", F.coalesce("entered", F.lit(False)))
        .groupBy("file", "part")
        .applyInPandas(_follow, f"file string, start long, stop long, {FIELD_TYPES}")
    )
    ids = {name: F.col(name).cast("long") for name in ("page_id", "refers_to")}
    whole = records.where("payload_digest is not null").select(*FIELDS).withColumns(ids)
    cut = records.where("payload_digest is null and stop is not null")
    if not cut.limit(1).count():
        return whole
    joined = _joined(spark, path, begins, cut.select("file", F.col("start").alias("first"), "stop"))
    return whole.unionByName(joined.withColumns(ids))


def _joined(spark: SparkSession, path: str, begins: DataFrame, cut: DataFrame) -> DataFrame:
    """Records whose payloads hold magic lines, put together from the texts between these."""

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        here, at = None, 0
        for batch in batches:
            starts = []
            for file, part, value in batch.itertuples(index=False, name=None):
                if (file, part) != here:
                    here, at = (file, part), 0
                starts.append(at)
                at += len(value) + len(MAGIC)
            yield batch.assign(start=starts)

    def join(rows: pd.DataFrame) -> pd.DataFrame:
        data = MAGIC.encode().join(rows.sort_values("start")["value"])
        return pd.DataFrame([_parsed(data)], columns=FIELDS)

    texts = _segments(spark, path).mapInPandas(place, "file string, part long, value binary, start long")
    texts = texts.join(begins, ["file", "part"]).select("file", "value", (F.col("start") + F.col("begin")).alias("start"))
    within = (F.col("t.file") == F.col("c.file")) & (F.col("start") >= F.col("first")) & (F.col("start") < F.col("stop"))
    pieces = texts.alias("t").join(cut.alias("c"), within).select("t.file", "first", "start", "value")
    return pieces.groupBy("file", "first").applyInPandas(join, FIELD_TYPES)


def archive_round_trip(pages: DataFrame, path: str | None = None) -> DataFrame:
    """``page_id, payload_bytes, payload_digest, record_type, refers_to`` as read from archives of ``pages``.

    For revisits, size and digest are those of the response they refer to. ``path`` is a new folder that all
    executors share. Null pages are empty payloads; an empty table gives no rows. Ids must not repeat, but any number of pages may lack one.
    """
    spark = pages.sparkSession
    path = path or fresh_path(spark, "archives")
    write_archives(pages, path)
    records = read_archives(spark, path)
    revisits = records.where("record_type = 'revisit'").select("page_id", "record_type", "refers_to")
    stored = records.where("record_type = 'response'")
    full = stored.select(F.col("page_id").alias("refers_to"), "payload_bytes", "payload_digest")
    columns = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]
    return stored.select(columns).unionByName(revisits.join(full, "refers_to").select(columns))
