"""Secret scan over a ledger of content-addressed text versions.

Every version of a text is addressed by the SHA-256 of its content (its blob).
A ledger holds, per blob and version of the rules, what a scan found. Only
pairs of blob and rule version that the ledger lacks are scanned; findings are
then joined back to every document that holds the blob. DataFrame functions
do all of it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagsift.llm.spans import NO_SPANS, count_kind, match_spans, named, running, span_list
from tagsift.sources.workspace import checkpointed, fresh_path

# Change this with any change of a rule: blobs are then scanned anew.
RULE_VERSION = "1"

# The key's name in either case, then the value it is given.
ASSIGNED = (
    r"(?:[Pp][Aa][Ss][Ss][Ww][Oo][Rr][Dd]|[Pp][Aa][Ss][Ss][Ww][Dd]|[Ss][Ee][Cc][Rr][Ee][Tt]|[Tt][Oo][Kk][Ee][Nn]"
    r"|[Aa][Pp][Ii]_?[Kk][Ee][Yy])[\"']?\x20*+[:=]\x20*+[\"']?"
)
ASSIGN_PATTERN = ASSIGNED + r"[A-Za-z0-9+/_.=-]++"
ACCESS_PATTERN = r"AKIA[A-Z0-9]{12,}+"
HEX_PATTERN = r"[0-9a-f]{32,}+"
# Formats that name their issuer, and headers of private keys.
ISSUED_PATTERN = (
    r"gh[pousr]_[A-Za-z0-9]{36,}+|xox[abprs]-[A-Za-z0-9-]{10,}+|AIza[A-Za-z0-9_-]{35}"
    r"|eyJ[A-Za-z0-9_-]{10,}+\.eyJ[A-Za-z0-9_-]{10,}+\.[A-Za-z0-9_-]++|-----BEGIN [A-Z ]{0,30}PRIVATE KEY-----"
)
BASE_KINDS = ["assign", "access", "hex"]


def secret_spans(text: Column) -> Column:
    """Spans of every kind, ordered by start and then kind.

    ``assign``: a password, secret, token or API key given a value of 8 characters or more;
    ``access``: access key ids; ``hex``: 32 or more hexadecimal digits; ``issued``: tokens whose
    format names their issuer, and private key headers.
    """
    long_enough = lambda s: F.char_length(F.regexp_replace(s["value"], "^" + ASSIGNED, "")) >= 8
    spans = F.concat(
        F.filter(match_spans(text, ASSIGN_PATTERN, "assign", 0), long_enough),
        match_spans(text, ACCESS_PATTERN, "access", 1),
        match_spans(text, HEX_PATTERN, "hex", 2),
        match_spans(text, ISSUED_PATTERN, "issued", 3),
    )
    return _by_start(spans)


def _by_start(spans: Column) -> Column:
    keyed = F.transform(spans, lambda s: F.struct(s["start"].alias("at"), s["rank"].alias("rank"), s.alias("span")))
    return F.transform(F.array_sort(keyed), lambda s: s["span"])


def scan_versions(docs: DataFrame, ledger: str | None = None, rule_version: str = RULE_VERSION) -> DataFrame:
    """``doc_id, blob, spans`` for every row of ``docs``, scanning only what the ledger lacks.

    ``ledger`` is a folder in storage that all executors share; what is scanned is added to it, so a
    later call with the same folder skips it. Without one, a new ledger is begun. A null text counts as
    empty. Rows that repeat an id are versions of one document and each keeps a row, as do
    rows without an id; an empty table gives no rows.
    """
    spark = docs.sparkSession
    ledger = ledger or fresh_path(spark, "secret-ledger")
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    blob = F.unhex(F.sha2(F.col("text"), 256))
    versions = checkpointed(texts.select("doc_id", blob.alias("blob")))
    holders = versions.groupBy("blob").agg(F.min("doc_id").alias("doc_id"))
    schema = f"blob binary, rule_version string, spans {NO_SPANS}"
    # An empty append first: the ledger can then be read whether or not it is new.
    spark.createDataFrame([], schema).write.mode("append").parquet(ledger)
    seen = spark.read.schema(schema).parquet(ledger).where(F.col("rule_version") == rule_version)
    unseen = holders.join(seen.select("blob"), "blob", "left_anti").alias("u")
    # Documents without an id hold texts too.
    holds = F.col("t.doc_id").eqNullSafe(F.col("u.doc_id")) & (blob == F.col("u.blob"))
    scanned = (
        texts.alias("t")
        .join(unseen, holds)
        .select("blob", F.lit(rule_version).alias("rule_version"), secret_spans(F.col("text")).alias("spans"))
        .dropDuplicates(["blob"])
    )
    scanned.write.mode("append").parquet(ledger)
    known = spark.read.schema(schema).parquet(ledger).where(F.col("rule_version") == rule_version)
    # Scans that run at the same time may both add a blob.
    found = known.where(F.size("spans") > 0).select("blob", "spans").dropDuplicates(["blob"])
    return versions.join(found, "blob", "left").select(
        "doc_id", "blob", F.coalesce("spans", F.array().cast(NO_SPANS)).alias("spans")
    )


def secret_report(docs: DataFrame) -> DataFrame:
    """``doc_id, n_assign, n_access, n_hex, base_sha256, spans``: the scan in digest form.

    ``spans`` lists every span as ``kind:start:stop``; ``base_sha256`` is the SHA-256 of that list
    without the ``issued`` ones.
    """
    base = F.filter("spans", lambda s: s["kind"].isin(BASE_KINDS))
    return scan_versions(docs).select(
        "doc_id",
        *[count_kind(F.col("spans"), kind).alias(f"n_{kind}") for kind in BASE_KINDS],
        F.sha2(span_list(base), 256).alias("base_sha256"),
        span_list(F.col("spans")).alias("spans"),
    )


def without_spans(text: Column, spans: Column, mask: str = "[SECRET]") -> Column:
    """The text with every span, and what overlapping spans cover together, replaced by ``mask``.

    ``spans`` are ordered by start.
    """

    def kept(s: Column, reach: Column) -> Column:
        # What lies between the furthest end of earlier spans and this one; a null where they overlap.
        return F.when(s["start"] >= reach, F.substring(text, reach + 1, s["start"] - reach))

    def cut(stops: Column) -> Column:
        before = F.concat(F.array(F.lit(0)), F.slice(stops, 1, F.size(stops) - 1))
        rest = F.substring(text, F.element_at(stops, -1) + 1, F.char_length(text))
        # Joining skips nulls.
        return F.array_join(F.concat(F.zip_with(spans, before, kept), F.array(rest)), mask)

    stops = running(F.transform(spans, lambda s: s["stop"]), F.greatest)
    return F.when(F.size(spans) > 0, named(stops, cut)).otherwise(text)
