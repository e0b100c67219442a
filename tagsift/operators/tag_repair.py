"""Typing errors in tags, found and corrected.

Two tags that differ by one edit become equal once each loses at most one character. So every tag is listed under
itself and under all its forms without one character, and only tags that meet under one form are compared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagsift.functions.arrays import explode_rows
from tagsift.functions.tags import parse_tags
from tagsift.functions.text import fold_tag
from tagsift.operators.tags import one_spacing
from tagsift.sources.workspace import checkpointed

MIN_CHARACTERS = 5
TIMES_MORE = 10


def cleaned_tags(articles: DataFrame) -> DataFrame:
    """``article_id, tags``: each article once, with its distinct tags in lower case and single-spaced, in order."""
    tags = F.transform(parse_tags(F.coalesce("tags", F.lit("[]"))).tags, lambda t: fold_tag(one_spacing(t)))
    kept = F.array_distinct(F.filter(tags, lambda t: t.isNotNull() & (t != "")))
    return articles.select("article_id", kept.alias("tags")).dropDuplicates(["article_id"])


def _positions(last: Column) -> Column:
    return F.when(last >= 1, F.sequence(F.lit(1), last)).otherwise(F.array().cast("array<int>"))


def _shorter_forms(tag: Column) -> Column:
    n = F.char_length(tag)
    without = lambda i: F.concat(F.substring(tag, F.lit(1), i - 1), F.substring(tag, i + 1, n))
    return F.array_distinct(F.concat(F.array(tag), F.transform(_positions(n), without)))


def _swapped(tag: Column) -> Column:
    """The tag with each two neighbouring characters swapped."""
    n = F.char_length(tag)
    swap = lambda i: F.concat(F.substring(tag, F.lit(1), i - 1), F.substring(tag, i + 1, F.lit(1)), F.substring(tag, i, F.lit(1)), F.substring(tag, i + 2, n))
    return F.transform(_positions(n - 1), swap)


def misspelt_tags(counts: DataFrame, min_characters: int = MIN_CHARACTERS, times_more: int = TIMES_MORE) -> DataFrame:
    """``tag, articles, correction, correction_articles`` for every tag that is a typing error of another.

    ``counts`` has ``tag, articles``, each tag once. A tag of ``min_characters`` or more is an error of one that ``times_more``
    times as many articles have and that a single edit leads to: a character added, deleted or replaced, or two neighbours swapped.
    Tags with digits are left alone. Of several corrections the most used counts, the smallest by code point among equals. Where a correction is an error itself, its own correction counts.
    """
    forms = counts.where(~F.col("tag").rlike("[0-9]")).select("tag", "articles", F.explode(_shorter_forms(F.col("tag"))).alias("form"))
    wrong = forms.where(F.char_length("tag") >= min_characters)
    right = forms.select("form", F.col("tag").alias("correction"), F.col("articles").alias("correction_articles"))
    one_edit = (F.levenshtein("tag", "correction") == 1) | F.array_contains(_swapped(F.col("tag")), F.col("correction"))
    met = wrong.join(right, "form").where((F.col("correction_articles") >= times_more * F.col("articles")) & (F.col("tag") != F.col("correction")) & one_edit)
    best = F.min(F.struct(-F.col("correction_articles"), "correction", "correction_articles"))
    found = checkpointed(met.groupBy("tag", "articles").agg(best.alias("best")).select("tag", "articles", "best.correction", "best.correction_articles"))
    # Each step leads to a tag that is many times as frequent, so there are few.
    while True:
        onward = found.select(F.col("tag").alias("correction"), F.col("correction").alias("_to"), F.col("correction_articles").alias("_n"))
        if not found.join(onward, "correction", "left_semi").limit(1).count():
            return found
        moved = found.join(onward, "correction", "left")
        found = checkpointed(
            moved.select("tag", "articles", F.coalesce("_to", "correction").alias("correction"), F.coalesce("_n", "correction_articles").alias("correction_articles"))
        )


def corrected_tags(articles: DataFrame, errors: DataFrame, *keys: str) -> DataFrame:
    """``keys..., tags`` with every error corrected; each tag once, in order of first appearance.

    ``articles`` has one row for each value of ``keys``, with its ``tags``.
    """
    each = articles.select(*keys, F.posexplode("tags").alias("at", "tag")).join(errors.select("tag", "correction"), "tag", "left")
    lists = each.groupBy(*keys).agg(F.sort_array(F.collect_list(F.struct("at", F.coalesce("correction", "tag").alias("tag")))).alias("_tags"))
    corrected = F.coalesce(F.array_distinct(F.col("_tags.tag")), F.array().cast("array<string>"))
    return articles.select(*keys).join(lists, list(keys), "left").select(*keys, corrected.alias("tags"))


def repair_tags(tables: dict[str, DataFrame]) -> tuple[DataFrame, DataFrame]:
    """The errors found over all tables of articles together, and ``source, article_id, tags`` corrected."""
    rows = None
    for name, articles in tables.items():
        one = cleaned_tags(articles).select(F.lit(name).alias("source"), "article_id", "tags")
        rows = one if rows is None else rows.unionByName(one)
    rows = checkpointed(rows)
    counts = explode_rows(rows, "tags", "tag", "article_id").groupBy("tag").agg(F.count("*").alias("articles"))
    errors = misspelt_tags(checkpointed(counts))
    return errors, corrected_tags(rows, errors, "source", "article_id")
