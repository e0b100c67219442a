"""Tag-level operators: distribution, thresholds, top tags, spelling variants.

The distribution counts tags in their original spelling ('AI' and 'ai' are
two tags), while every word table uses lower-cased tags. Top tags are picked
on original spellings and lower-cased afterwards, so spellings that fold
together count once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tagsift.functions.arrays import explode_rows
from tagsift.functions.tags import parse_tags
from tagsift.functions.text import fold_tag

FREQUENT_MORE_THAN = 30


def tag_distribution(tagged: DataFrame) -> DataFrame:
    """``tag, count``: tagged rows per spelling, null tag included.

    Sorted by count ascending, then tag descending, null last among equals.
    The aggregation is partial map-side, so a tag on a third of all rows
    costs one row per partition in the shuffle.
    """
    counts = tagged.groupBy("tag").agg(F.count(F.lit(1)).alias("count"))
    return counts.orderBy(F.asc("count"), F.desc_nulls_last("tag"))


def frequent_tags(dist: DataFrame, more_than: int = FREQUENT_MORE_THAN) -> DataFrame:
    """Tags whose count is strictly above ``more_than``."""
    return dist.where(F.col("count") > more_than).select("tag", "count")


def top_tags(dist: DataFrame, n: int, more_than: int = FREQUENT_MORE_THAN) -> DataFrame:
    """The ``n`` most used non-null tags above the threshold, lower-cased.

    ``tag`` (lower-cased), ``position`` (best position among its spellings,
    1 = most used), ``count`` (summed over its selected spellings). Picking
    ``n`` is a top-k of at most ``n`` rows per partition.
    """
    picked = (
        dist.where(F.col("tag").isNotNull() & (F.col("count") > more_than))
        .orderBy(F.desc("count"), F.asc("tag"))
        .limit(n)
    )
    ranked = picked.withColumn(
        "position", F.row_number().over(Window.orderBy(F.desc("count"), F.asc("tag")))
    )
    return (
        ranked.groupBy(fold_tag(F.col("tag")).alias("tag"))
        .agg(F.min("position").cast("int").alias("position"), F.sum("count").alias("count"))
        .select("tag", "position", "count")
    )


def restrict_to_tags(scores: DataFrame, tags: DataFrame) -> DataFrame:
    """Rows of ``scores`` whose tag is in ``tags``; a semi-join, so rows never repeat.

    ``tags`` is a top-n list (bounded by n), so it is broadcast.
    """
    kept = scores.join(F.broadcast(tags.select("tag").distinct()), "tag", "left_semi")
    return kept.select(*scores.columns)


def tag_case_variants(tagged: DataFrame) -> DataFrame:
    """Spellings of the same lower-cased tag: ``tag_folded, tag, tagged_rows, spellings``."""
    per_spelling = (
        tagged.where(F.col("tag").isNotNull())
        .groupBy("tag_folded", "tag")
        .agg(F.count(F.lit(1)).alias("tagged_rows"))
    )
    w = Window.partitionBy("tag_folded")
    return (
        per_spelling.withColumn("spellings", F.count(F.lit(1)).over(w).cast("int"))
        .where(F.col("spellings") >= 2)
        .select("tag_folded", "tag", "tagged_rows", "spellings")
    )


def tags_per_article_histogram(prepared: DataFrame) -> DataFrame:
    """``n_tags, article_rows``: how many prepared rows carry 0, 1, 2, ... tags."""
    return prepared.groupBy(F.size("tags").cast("int").alias("n_tags")).agg(
        F.count(F.lit(1)).alias("article_rows")
    )


def article_tag_sets(prepared: DataFrame) -> DataFrame:
    """``article_id, tags``: each article once, with its distinct non-null lower-cased tags.

    Only the id and the short tag array are shuffled to drop copies; the text
    never moves.
    """
    folded = F.array_distinct(F.filter(F.transform("tags", fold_tag), lambda t: t.isNotNull()))
    return prepared.select("article_id", folded.alias("tags")).dropDuplicates(["article_id"])


def article_tags(prepared: DataFrame) -> DataFrame:
    """``article_id, tag``: each article's distinct lower-cased tags, one row each."""
    return explode_rows(article_tag_sets(prepared), "tags", "tag", "article_id")


def one_spacing(tag: Column) -> Column:
    """The tag with each run of white space as one space, and none at the ends."""
    return F.trim(F.regexp_replace(tag, r"[ \t\n\x0B\f\r\u00A0]+", " "))


def tag_spellings(tagged: DataFrame) -> DataFrame:
    """``tag, agreed``: every spelling as parsed, with the one that stands for all that differ by case or blanks.

    Runs of white space count as one space, and none at the ends. The agreed spelling is the most
    used form after that, the smallest by code point among equals. Null and blank tags have none.
    """
    form = one_spacing(F.col("tag"))
    counts = tagged.where(F.col("tag").isNotNull()).groupBy("tag").agg(F.count(F.lit(1)).alias("n"))
    forms = counts.withColumn("form", form).where("form != ''").withColumn("folded", fold_tag(F.col("form")))
    used = forms.groupBy("folded", "form").agg(F.sum("n").alias("n"))
    agreed = used.groupBy("folded").agg(F.min(F.struct(-F.col("n"), "form")).getField("form").alias("agreed"))
    return forms.join(agreed, "folded").select("tag", "agreed")


def unify_tags(prepared: DataFrame, spellings: DataFrame) -> DataFrame:
    """``article_id, tags``: each row's tags in their agreed spellings, in order of first appearance, each once.

    Spellings are looked up once per distinct tag list, so repeated rows stay apart without row numbers.
    """
    lists = prepared.select(F.col("tags").alias("given")).distinct()
    each = lists.select("given", F.posexplode("given").alias("at", "tag")).join(spellings, "tag")
    placed = each.groupBy("given").agg(F.array_sort(F.collect_list(F.struct("at", "agreed"))).alias("found"))
    unified = placed.select("given", F.array_distinct("found.agreed").alias("unified"))
    rows = prepared.select("article_id", F.col("tags").alias("given")).join(unified, "given", "left")
    return rows.select("article_id", F.coalesce("unified", F.array().cast("array<string>")).alias("tags"))


def utc_day(time: Column) -> Column:
    """The UTC calendar day, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(time) / F.lit(86_400_000_000)).cast("int"))


def tag_trend_by_month(prepared: DataFrame) -> DataFrame:
    """``tag, month, tagged_rows, previous_rows, change`` per lower-cased tag and month.

    ``prepared`` carries ``published``. A month is the calendar month (UTC)
    of publication; rows without a publication time are left out. One row
    per (tag, month) that has tagged rows; ``previous_rows`` counts the
    calendar month before (0 when that month has none), and ``change`` is
    the difference. The counts aggregate map-side; the previous month comes
    from joining the (tag, month) counts with themselves shifted by a month,
    a join on the small aggregate, never on the rows.
    """
    dated = prepared.where(F.col("published").isNotNull()).select("tags", "published")
    rows = explode_rows(dated, "tags", "tag", "published")
    month = F.trunc(utc_day(F.col("published")), "month")
    counts = rows.groupBy(fold_tag(F.col("tag")).alias("tag"), month.alias("month")).agg(
        F.count(F.lit(1)).alias("tagged_rows")
    )
    before = counts.select(
        F.col("tag").alias("_tag"),
        F.add_months(F.col("month"), 1).alias("_month"),
        F.col("tagged_rows").alias("previous_rows"),
    )
    same_tag = F.col("tag").eqNullSafe(F.col("_tag")) & (F.col("month") == F.col("_month"))
    joined = counts.join(before, same_tag, "left")
    previous = F.coalesce(F.col("previous_rows"), F.lit(0)).cast("bigint")
    return joined.select(
        "tag",
        "month",
        "tagged_rows",
        previous.alias("previous_rows"),
        (F.col("tagged_rows") - previous).alias("change"),
    )


def author_tag_profile(prepared: DataFrame) -> DataFrame:
    """``author, tag, tagged_rows, author_rows, tag_rows, share_of_tag`` per author and tag.

    ``prepared`` carries the raw ``authors`` literal, parsed like a tag list.
    Every tagged row (lower-cased tag) counts once for each of its article's
    authors; rows whose authors are null, empty or unparseable count under a
    null author, so every tagged row is counted. ``author_rows`` is the
    author's tagged rows over all tags, ``tag_rows`` the tag's tagged rows,
    and ``share_of_tag`` = tagged_rows / tag_rows shows how much of a tag
    one author writes (co-authored rows count for each author, so shares
    may sum past 1). All counts aggregate map-side, so an author on a tenth
    of all rows costs one row per tag per partition in the shuffle.
    """
    parsed = prepared.withColumn("_authors", parse_tags(F.col("authors")).tags)
    nobody = F.array(F.lit(None).cast("string"))
    has_authors = F.size(F.coalesce(F.col("_authors"), F.array().cast("array<string>"))) > 0
    staged = parsed.select(
        F.transform("tags", fold_tag).alias("tags"),
        F.when(has_authors, F.col("_authors")).otherwise(nobody).alias("authors"),
    )
    tagged = explode_rows(staged, "tags", "tag", "authors")
    tag_rows = tagged.groupBy(F.col("tag").alias("_tag")).agg(F.count(F.lit(1)).alias("tag_rows"))
    by_author = explode_rows(tagged, "authors", "author", "tag")
    counts = by_author.groupBy("author", "tag").agg(F.count(F.lit(1)).alias("tagged_rows"))
    author_rows = by_author.groupBy(F.col("author").alias("_author")).agg(
        F.count(F.lit(1)).alias("author_rows")
    )
    joined = counts.join(tag_rows, F.col("tag").eqNullSafe(F.col("_tag"))).join(
        author_rows, F.col("author").eqNullSafe(F.col("_author"))
    )
    return joined.select(
        "author",
        "tag",
        "tagged_rows",
        "author_rows",
        "tag_rows",
        (F.col("tagged_rows") / F.col("tag_rows")).alias("share_of_tag"),
    )
