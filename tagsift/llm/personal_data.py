"""Personal data: validated patterns, plus look-alikes chosen by boosted trees.

Spans of four kinds (email, ip, card, phone) that pass their checks are always
reported. Looser generators also propose whatever resembles them: addresses
written out in words, long digit groups in any spacing. Gradient-boosted trees score
them by their format and the words in front. The trees learn from validated spans, also
rewritten with signs spelled out or separators changed, from proposals that cannot be
personal data, and from made-up cases of both sorts. Proposals of which neither is known are not learned
from; a threshold calibrated on held-out cases picks those of them to report too. DataFrame functions and Spark ML do all of it.
"""

from __future__ import annotations

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tagsift.functions.arrays import explode_rows
from tagsift.llm.spans import NO_SPANS, SPAN, count_kind, match_spans, named, running, span_list
from tagsift.sources.workspace import checkpointed

KINDS = ["email", "ip", "card", "phone"]
_LOCAL = r"[A-Za-z0-9._%+-]"
# A match can only begin where the run of its first characters begins, or where the last match ended;
# saying so keeps the search linear in very long runs.
PATTERNS = {
    "email": rf"(?:\G|(?<!{_LOCAL})){_LOCAL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
# Proposals: addresses with the signs written out or odd domains, and digit groups of any layout.
ADDRESS_LIKE = (
    r"(?<![^\s,;:<>|()\[\]])[^\s,;:<>|@()\[\]]{1,64}+(?:@|\x20?[(\[]at[)\]]\x20?)"
    r"[A-Za-z0-9-]{1,63}(?:(?:\.|\x20?[(\[]dot[)\]]\x20?)[A-Za-z0-9-]{1,63}){1,8}"
)
# Digits inside a longer word, such as a hash, are no number.
NUMBER_LIKE = r"(?<![A-Za-z0-9])\+?+[0-9(][0-9\x20()./-]{5,40}[0-9](?![A-Za-z0-9])"
DATE = r"(?<![0-9])(?:(?:19|20)[0-9]{2}([./-])[01]?[0-9]\1[0-3]?[0-9]|[0-3]?[0-9]([./-])[01]?[0-9]\2(?:19|20)[0-9]{2})(?![0-9])"
CONTEXT = 24
CONTEXT_WORDS = r"(?i)\b(?:call|card|cell|contact|e-?mail|fax|ip|mail|mobile|phone|tel|visa)\b"

# Made-up cases of each sort, and the least that all of them weigh together, as a share of the known proposals.
MADE_UP_ROWS = 500
MADE_UP_SHARE = 0.175
# The precision that the trees' threshold must reach on held-out rows.
MIN_PRECISION = 0.95
FEATURES = ["length", "digits", "groups", "dots", "dashes", "brackets", "at", "plus", "longest", "cue"]


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def passes_luhn(digits: Column) -> Column:
    """Whether a string of digits passes the Luhn check."""
    n = F.char_length(digits)

    def weighed(i: Column) -> Column:
        d = F.substring(digits, n - i, F.lit(1)).cast("int")
        return F.when(i % 2 == 0, d).otherwise(2 * d - F.when(d > 4, 9).otherwise(0))

    return F.aggregate(F.transform(F.sequence(F.lit(0), n - 1), weighed), F.lit(0), lambda a, b: a + b) % 10 == 0


def _valid(kind: str):
    if kind == "ip":
        part = lambda p: F.char_length(F.regexp_replace(p, "^0+(?=.)", "")) <= 3
        return lambda s: F.forall(
            F.split(s["value"], r"\."), lambda p: part(p) & (F.right(p, F.lit(3)).cast("int") <= 255)
        )
    if kind == "card":
        return lambda s: F.char_length(_digits(s["value"])).between(13, 19) & passes_luhn(_digits(s["value"]))
    if kind == "phone":
        return lambda s: F.char_length(_digits(s["value"])).between(9, 15)
    return lambda s: F.lit(True)


def validated_spans(text: Column) -> Column:
    """Email addresses, IPv4 addresses, card numbers that pass the Luhn check, and
    international phone numbers: by kind, then start."""
    return F.concat(
        *[F.filter(match_spans(text, PATTERNS[k], k, i, CONTEXT), _valid(k)) for i, k in enumerate(KINDS)]
    )


def _proposals(text: Column) -> Column:
    return F.concat(
        match_spans(text, ADDRESS_LIKE, "email", 0, CONTEXT), match_spans(text, NUMBER_LIKE, "number", 3, CONTEXT)
    )


def _compared(base: Column, proposed: Column) -> Column:
    """``span, valid`` for each proposal: whether a validated span overlaps it."""
    none = F.lit(None).cast(SPAN)
    # At its end, a proposal sees how far the spans that began before it reach.
    points = F.array_sort(F.concat(
        F.transform(proposed, lambda s: F.struct(s["stop"].alias("at"), F.lit(0).alias("reach"), s.cast(SPAN).alias("span"))),
        F.transform(base, lambda s: F.struct(s["start"].alias("at"), s["stop"].alias("reach"), none.alias("span"))),
    ))

    def compare(sorted_points: Column) -> Column:
        reached = running(F.transform(sorted_points, lambda p: p["reach"]), F.greatest)
        pairs = F.zip_with(sorted_points, reached, lambda p, r: F.struct(p["span"].alias("span"), (r > p["span"]["start"]).alias("valid")))
        return F.filter(pairs, lambda p: p["span"].isNotNull())

    return named(points, compare)


def _clean(kind: Column, value: Column) -> Column:
    """Whether a number is a date, or has too few or too many digits for a phone number and is no valid card number."""
    n = F.char_length(_digits(value))
    # More digits can be several phone numbers in a row, unless each group is too long for one.
    return (kind == "number") & (value.rlike(DATE) | (n < 9) | n.between(16, 19) | value.rlike("^(?:[^0-9]*[0-9]{16,}+)+$"))


def _with_features(proposals: DataFrame) -> DataFrame:
    value = F.col("value")
    count = lambda chars: F.char_length(F.regexp_replace(value, f"[^{chars}]", "")).cast("double")
    groups = F.filter(F.split(value, "[^0-9]+"), lambda x: x != "")
    columns = {
        "length": F.char_length(value).cast("double"),
        "digits": count("0-9"),
        "groups": F.size(groups).cast("double"),
        "dots": count("."),
        "dashes": count("-"),
        "brackets": count("()\\[\\]"),
        "at": count("@"),
        "plus": value.startswith("+").cast("double"),
        "longest": F.coalesce(F.array_max(F.transform(groups, F.char_length)), F.lit(0)).cast("double"),
        "cue": F.col("before").rlike(CONTEXT_WORDS).cast("double"),
    }
    return proposals.withColumns(columns)


def _with_vectors(rows: DataFrame) -> DataFrame:
    return VectorAssembler(inputCols=FEATURES, outputCol="features").transform(rows)


def _threshold(held_out: DataFrame) -> float | None:
    """The lowest of the 25 score levels above one half from which on MIN_PRECISION of the held-out rows are positive."""
    level = F.floor(F.col("score") * 50).cast("int")
    counts = {r["level"]: (r["n"], r["good"]) for r in held_out.groupBy(level.alias("level")).agg(
        F.sum("weight").alias("n"), F.sum(F.col("label") * F.col("weight")).alias("good")).collect()}
    best, n, good = None, 0.0, 0.0
    for at in sorted(counts, reverse=True):
        n, good = n + counts[at][0], good + counts[at][1]
        if at >= 25 and good >= MIN_PRECISION * n:
            best = at / 50
    return best


def find_personal_data(docs: DataFrame) -> DataFrame:
    """``doc_id, base, added`` for every row of ``docs``: arrays of validated and of chosen spans.

    The trees learn from every proposal that is known to be right or wrong. Null and empty texts have no
    spans; rows that repeat an id are handled each by itself; an empty table gives no rows.
    """
    text = F.coalesce("text", F.lit(""))
    # Reading a checkpoint always gives the same partitions, so the row numbers are stable.
    rows = checkpointed(
        docs.select("doc_id", validated_spans(text).alias("base"), _proposals(text).alias("proposed"))
    ).withColumn("row", F.monotonically_increasing_id())
    proposals = (
        explode_rows(rows.where(F.size("proposed") > 0), _compared(F.col("base"), F.col("proposed")), "c", "row")
        .select("row", "c.span.*", "c.valid")
        .withColumn("label", F.when(F.col("valid"), 1.0).when(_clean(F.col("kind"), F.col("value")), 0.0))
    )
    chosen = _chosen(proposals)
    if chosen is None:
        return rows.select("doc_id", "base", F.array().cast(NO_SPANS).alias("added"))
    digits = F.char_length(_digits(F.col("value")))
    kind = (
        F.when(F.col("kind") == "email", "email")
        .when(F.col("value").rlike("^[0-9]+([.][0-9]+){3}$"), "ip")
        .when(digits.between(13, 19), "card")
        .otherwise("phone")
    )
    rank = F.array_position(F.array(*[F.lit(k) for k in KINDS]), kind).cast("int") - 1
    span = F.struct(rank.alias("rank"), "start", "stop", kind.alias("kind"), "value", "before").cast(SPAN)
    added = chosen.groupBy("row").agg(F.array_sort(F.collect_list(span)).alias("added"))
    return rows.join(added, "row", "left").select(
        "doc_id", "base", F.coalesce("added", F.array().cast(NO_SPANS)).alias("added")
    )


def _rewritten(kind: Column, value: Column) -> Column:
    """The value, and what it would be with signs spelled out or with other separators."""
    dotted = lambda dot: F.regexp_replace(value, r"\.(?=[^@]*$)", dot)
    address = [F.replace(dotted(dot), F.lit("@"), F.lit(at)) for at, dot in [("(at)", "."), (" [at] ", " [dot] "), ("(at)", "(dot)")]]
    number = [F.regexp_replace(F.substring(value, 2, 99), "[^0-9]+", sign) for sign in "./-"]
    return (
        F.when(kind == "email", F.array(value, *address))
        .when(value.startswith("+"), F.array(value, *number))
        .otherwise(F.array(value))
    )


def _made_up(spark: SparkSession) -> DataFrame:
    """Made-up addresses and phone numbers, and as many dates, amounts and plain numbers, which are clean."""
    n = F.col("id")
    letters = F.translate(F.sha1(n.cast("string")), "0123456789", "ghijklmnop")
    digits = F.regexp_replace(F.rpad(F.abs(F.xxhash64(n)).cast("string"), 19, "7"), "^0", "1")
    address = F.concat(F.left(letters, 2 + n % 11), F.lit("@"), F.substring(letters, F.lit(15), (4 + n % 9).cast("int")), F.lit(".org"))
    phone = F.regexp_replace(F.left(digits, 9 + n % 6), "^(..)(...)(...)", "+$1 $2 $3-")
    date = F.date_format(F.date_add(F.lit("1980-01-01").cast("date"), (n * 17).cast("int")), "yyyy-MM-dd")
    amount = F.format_number(F.left(digits, 7 + n % 8).cast("long"), 0)
    cases = [("email", address, 1.0), ("number", phone, 1.0), ("number", date, 0.0), ("number", F.concat(date, F.lit(" "), F.left(digits, F.lit(4))), 0.0),
             ("number", F.translate(amount, ",", "."), 0.0), ("number", F.translate(amount, ",", " "), 0.0), ("number", F.left(digits, 7 + n % 9), 0.0)]
    rows = F.array(*[F.struct(F.lit(k).alias("kind"), v.alias("value"), F.lit("").alias("before"), F.lit(y).alias("label")) for k, v, y in cases])
    return spark.range(MADE_UP_ROWS).select(F.inline(rows))


def _cases(known: DataFrame, n_known: int) -> DataFrame:
    """What the trees learn from: every known proposal and the made-up cases, one row per combination of features with its ``weight``."""
    made_up = _made_up(known.sparkSession)
    least = MADE_UP_SHARE * n_known / made_up.count()
    columns = ["kind", "value", "before", "label"]
    cases = known.select(*columns, F.lit(1.0).alias("weight")).unionByName(made_up.select(*columns, F.lit(max(1.0, least)).alias("weight")))
    # All forms of a value are either learned from or held out.
    cases = cases.withColumn("held_out", F.pmod(F.xxhash64(F.lit("held out"), "value"), F.lit(4)) == 0)
    forms = F.when(F.col("label") == 1, _rewritten(F.col("kind"), F.col("value"))).otherwise(F.array("value"))
    featured = _with_features(cases.withColumn("value", F.explode(forms)))
    return featured.groupBy(*FEATURES, "label", "held_out").agg(F.sum("weight").alias("weight"))


def _chosen(proposals: DataFrame) -> DataFrame | None:
    """Proposals without a label that the trees take for personal data."""
    totals = proposals.agg(F.count("label").alias("known"), F.count_if(F.col("label").isNull()).alias("open")).first()
    if not totals["open"]:
        return None
    cases = checkpointed(_with_vectors(_cases(proposals.where(F.col("label").isNotNull()), totals["known"])).select("features", "label", "held_out", "weight"))
    model = GBTClassifier(maxIter=10, maxDepth=4, seed=1, weightCol="weight").fit(cases.where(~F.col("held_out")))

    def scored(df: DataFrame) -> DataFrame:
        return model.transform(df).withColumn("score", F.get(vector_to_array("probability"), F.lit(1)))

    least = _threshold(scored(cases.where("held_out")))
    if least is None:
        return None
    return scored(_with_vectors(_with_features(proposals.where(F.col("label").isNull())))).where(F.col("score") >= least)


def personal_data_report(docs: DataFrame) -> DataFrame:
    """``doc_id, n_email, n_ip, n_card, n_phone, base_sha256, spans``: the findings in digest form.

    ``spans`` lists every span as ``kind:start:stop`` by kind and start; the counts and
    ``base_sha256``, the SHA-256 of such a list, cover the validated ones.
    """
    return find_personal_data(docs).select(
        "doc_id",
        *[count_kind(F.col("base"), kind).alias(f"n_{kind}") for kind in KINDS],
        F.sha2(span_list(F.col("base")), 256).alias("base_sha256"),
        span_list(F.array_sort(F.concat("base", "added"))).alias("spans"),
    )
