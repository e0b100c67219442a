"""Article-level operators: keep scorable rows, parse tags, tokenise text.

All of these are narrow transformations (no shuffle) except where a result
must hold each ``article_id`` once; scraped copies of an article share one
``article_id`` and are byte-identical.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagsift.functions.arrays import explode_rows
from tagsift.functions.tags import parse_tags
from tagsift.functions.text import clean_text, fold_tag, run_lengths, run_starts, tokenize

# Inputs estimated below this many bytes are spread over all cores before the text work.
SPREAD_BELOW_BYTES = 1 << 30


def stop_word_list(stop_words: DataFrame | Iterable[str] | None) -> list[str]:
    """Distinct stop words from a ``word`` column or any iterable of strings; by default Spark's English list."""
    if stop_words is None:
        return StopWordsRemover.loadDefaultStopWords("english")
    if isinstance(stop_words, DataFrame):
        rows = stop_words.select("word").where(F.col("word").isNotNull()).distinct().collect()
        return sorted(r.word for r in rows)
    return sorted(set(stop_words))


def parsed_tags(articles: DataFrame, tags_col: str = "tags") -> DataFrame:
    """Add ``parsed`` (array) and ``status`` for every row whose tags are not null."""
    p = parse_tags(F.col(tags_col))
    return articles.where(F.col(tags_col).isNotNull()).withColumn("_p", p).select(
        "*", F.col("_p.tags").alias("parsed"), F.col("_p.status").alias("status")
    ).drop("_p")


def spread(df: DataFrame) -> DataFrame:
    """Spread a small batch input over the cluster.

    Cleaning and tokenising are CPU-bound per row, so a small table stored in a
    few row groups would run on a few cores. The text of larger tables is never
    shuffled; streams are left alone too. The size is the optimiser's estimate, so
    nothing runs to find it.
    """
    if df.isStreaming:
        return df
    size = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    if int(size) < SPREAD_BELOW_BYTES:
        return df.repartition(df.sparkSession.sparkContext.defaultParallelism)
    return df


def prepare_articles(articles: DataFrame, keep: Iterable[str] = ()) -> DataFrame:
    """Scorable articles: ``article_id``, ``text`` and the parsed ``tags`` array.

    Rows whose text or tags is null are dropped; nothing else is, so empty or
    unparseable tag lists stay (as empty arrays). Repeated rows stay repeated.
    ``keep`` names extra input columns to carry along.
    """
    extra = [c for c in keep if c not in ("article_id", "text", "tags")]
    kept = articles.where(F.col("text").isNotNull() & F.col("tags").isNotNull())
    kept = spread(kept.select("article_id", "text", "tags", *extra))
    return kept.select(
        "article_id", "text", parse_tags(F.col("tags")).tags.alias("tags"), *extra
    )


def tagged_rows(prepared: DataFrame) -> DataFrame:
    """One row per tag list element: ``article_id``, ``tag``, ``tag_folded``.

    Repeated rows and repeated tags give repeated rows; an empty list gives
    none; a null element gives a null tag. The row count is N, the number of
    documents the scores are defined over.
    """
    return explode_rows(prepared, "tags", "tag", "article_id").withColumn(
        "tag_folded", fold_tag(F.col("tag"))
    )


def with_cleaned(df: DataFrame, text_col: str = "text", out: str = "cleaned") -> DataFrame:
    return df.withColumn(out, clean_text(F.col(text_col)))


def with_words(df: DataFrame, text_col: str = "text", out: str = "words") -> DataFrame:
    """Add all words of the cleaned text, stop words included, in order."""
    # The cleaned text gets its own column: tokenize reads it twice (the
    # one-space test and the split), and an inlined expression would be
    # cleaned twice, since common-subexpression elimination skips
    # conditional branches. Catalyst keeps a projection that feeds a costly
    # expression to two uses separate, so the text is cleaned once.
    cleaned = "_cleaned"
    staged = df.withColumn(cleaned, clean_text(F.col(text_col)))
    return staged.withColumn(out, tokenize(F.col(cleaned))).drop(cleaned)


def with_tokens(
    df: DataFrame,
    stop_words: DataFrame | Iterable[str] | None,
    text_col: str = "text",
    out: str = "tokens",
) -> DataFrame:
    """Add the article's words, stop words removed (case-insensitive), order kept.

    Stop words are matched as given, lower-cased only, so a listed word with a
    curly apostrophe or blanks matches nothing, because cleaned words hold
    neither.
    """
    words = stop_word_list(stop_words)
    raw = "_raw_tokens"
    staged = with_words(df, text_col, raw)
    remover = StopWordsRemover(
        inputCol=raw, outputCol=out, stopWords=words, caseSensitive=False, locale="en_US"
    )
    return remover.transform(staged).drop(raw)


def tokenize_articles(prepared: DataFrame, stop_words) -> DataFrame:
    """``article_id``, ``tokens`` for every prepared row."""
    return with_tokens(prepared.select("article_id", "text"), stop_words).select(
        "article_id", "tokens"
    )


def with_terms(df: DataFrame, tokens_col: str = "tokens", out: str = "terms") -> DataFrame:
    """Add the in-row bag of words ``array<struct<word, tf>>``, ordered by word.

    The words are sorted inside the row and each run of equal words becomes
    one (word, tf) entry: O(n log n) per row, with no shuffle, so counting
    words never moves the text across the cluster. The sorted array and the
    run starts are separate columns so that the per-element lambdas read
    them instead of re-sorting.
    """
    staged = df.withColumn("_sorted", F.sort_array(F.col(tokens_col)))
    staged = staged.withColumn("_starts", run_starts(F.col("_sorted")))
    return staged.withColumn(out, run_lengths(F.col("_sorted"), F.col("_starts"))).drop(
        "_sorted", "_starts"
    )


def term_counts(prepared: DataFrame, stop_words) -> DataFrame:
    """Bag of words per article: ``article_id``, ``word``, ``tf``.

    Copies of an article share its ``article_id`` and are identical, so one
    of them is kept. Counting happens inside each row; the copies are dropped
    while an article is still one row, before its words become rows.
    """
    terms = with_terms(tokenize_articles(prepared, stop_words)).select("article_id", "terms")
    once = explode_rows(terms.dropDuplicates(["article_id"]), "terms", "t", "article_id")
    return once.select("article_id", "t.word", "t.tf")
