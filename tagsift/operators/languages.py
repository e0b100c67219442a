"""Articles in several languages: words ranked per language, and languages learned from text.

Cleaning keeps every letter and combining mark here, where the usual cleaning keeps ``a-z`` alone. Languages are
learned as naive Bayes over runs of three characters, from the language that pages declare. Some declare a
wrong one; runs that are rare in a language weigh little, so a small share of wrong labels does no harm.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, StopWordsRemover, StringIndexer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagsift.functions.arrays import explode_rows
from tagsift.functions.text import (
    JAVA_WHITESPACE,
    collapse_whitespace,
    fold_tag,
    fold_text,
    normalize_apostrophes,
    tokenize,
)
from tagsift.operators.analysis import rank_both
from tagsift.operators.articles import stop_word_list, with_terms
from tagsift.sources.workspace import checkpointed

STOP_WORDS_LANGUAGE = "en"
# Slots that runs of characters are hashed into: the model holds one weight per slot and language.
MODEL_SLOTS = 1 << 16
HOLDOUT_MODULUS = 10


def declared_language(lang: Column) -> Column:
    """``de`` for ``de``, `` DE`` and ``de-AT``; null when nothing is declared."""
    return F.nullif(fold_text(F.regexp_extract(F.btrim(lang, F.lit(JAVA_WHITESPACE)), "^[^-_]*", 0)), F.lit(""))


def clean_letters(text: Column) -> Column:
    """Lower-case text of letters of any script, combining marks, apostrophes and single spaces."""
    return collapse_whitespace(F.regexp_replace(normalize_apostrophes(fold_text(text)), r"[^\p{L}\p{M}\s']", ""))


def _with_terms(prepared: DataFrame, stop_words) -> DataFrame:
    """Add each row's words and their counts; stop words go from English rows only."""
    words = prepared.withColumn("_cleaned", clean_letters(F.col("text"))).withColumn("_words", tokenize(F.col("_cleaned")))
    remover = StopWordsRemover(
        inputCol="_words", outputCol="_kept", stopWords=stop_word_list(stop_words), caseSensitive=False, locale="en_US"
    )
    english = F.coalesce(F.col("language") == STOP_WORDS_LANGUAGE, F.lit(False))
    kept = remover.transform(words).withColumn("_tokens", F.when(english, F.col("_kept")).otherwise(F.col("_words")))
    return with_terms(kept, "_tokens")


def score_by_language(prepared: DataFrame, stop_words) -> DataFrame:
    """Both rankings of every word of every tag, each language scored as a corpus of its own.

    ``prepared`` holds ``lang``, ``text`` and the ``tags`` array. Returns ``language, tag, word,
    total_count, count_rank, total_tfidf, tfidf_rank``. Articles that declare no language form one corpus.
    """
    rows = _with_terms(prepared.withColumn("language", declared_language(F.col("lang"))), stop_words)
    # An entry without a word counts the tagged row itself.
    marker = F.array(F.struct(F.lit(None).cast("string").alias("word"), F.lit(0).cast("bigint").alias("tf")))
    # No declared language is empty, so an empty one can stand for null in joins.
    language = F.coalesce("language", F.lit("")).alias("language")
    rows = rows.select(language, F.transform("tags", fold_tag).alias("folded"), F.concat("terms", marker).alias("terms"))
    terms = explode_rows(explode_rows(rows, "folded", "tag", "language", "terms"), "terms", "t", "language", "tag")
    counts = checkpointed(
        terms.groupBy("language", "tag", F.col("t.word").alias("word")).agg(
            F.sum("t.tf").alias("total_count"), F.count(F.lit(1)).alias("n_rows")
        )
    )
    sizes = counts.where(F.col("word").isNull()).groupBy("language").agg(F.sum("n_rows").alias("n_docs"))
    words = counts.where(F.col("word").isNotNull())
    held = words.groupBy("language", "word").agg(F.sum("n_rows").alias("df")).join(sizes, "language")
    idf = F.log((F.col("n_docs") + 1) / (F.col("df") + 1))
    stats = words.join(held.select("language", "word", idf.alias("idf")), ["language", "word"])
    ranked = rank_both(stats, ["language", "tag"])
    return ranked.withColumn("language", F.nullif("language", F.lit("")))


def _with_runs(articles: DataFrame) -> DataFrame:
    """Add ``runs``: every run of three characters of the cleaned text, a space at either end included."""
    padded = F.concat(F.lit(" "), F.trim(clean_letters(F.col("text"))), F.lit(" "))
    return articles.withColumn("runs", F.regexp_extract_all(padded, F.lit("(?=(...))"), F.lit(1)))


def fit_languages(articles: DataFrame) -> PipelineModel | None:
    """A model of the languages in ``declared`` from ``text``; None when no row declares one.

    Every row counts, and what the fit gathers is one weight per slot and language.
    """
    labelled = articles.where(F.col("declared").isNotNull() & F.col("text").rlike(r"\p{L}"))
    if labelled.isEmpty():
        return None
    indexer = StringIndexer(inputCol="declared", outputCol="label", handleInvalid="keep").fit(labelled)
    stages = [
        HashingTF(inputCol="runs", outputCol="features", numFeatures=MODEL_SLOTS),
        NaiveBayes(featuresCol="features", labelCol="label", smoothing=0.1),
        IndexToString(inputCol="prediction", outputCol="language", labels=indexer.labels),
    ]
    return Pipeline(stages=stages).fit(_with_runs(indexer.transform(labelled)))


def label_languages(model: PipelineModel | None, articles: DataFrame) -> DataFrame:
    """``article_id, declared, language`` for each article once: the language that its text suggests.

    Only the text decides, so equal texts get the same language; a text without a letter has none.
    """
    if model is None:
        labelled = articles.withColumn("language", F.lit(None).cast("string"))
    else:
        labelled = model.transform(_with_runs(articles))
    language = F.when(F.col("text").rlike(r"\p{L}"), F.col("language"))
    # Copies are dropped once the text is gone, so it never moves.
    return labelled.select("article_id", "declared", language.alias("language")).dropDuplicates(["article_id"])


def held_out(article_id: Column) -> Column:
    return F.pmod(article_id, F.lit(HOLDOUT_MODULUS)) == 0


def language_accuracy(labelled: DataFrame) -> DataFrame:
    """``declared, articles, agreeing, share`` over held-out articles that declare a language and hold a letter."""
    tested = labelled.where(held_out(F.col("article_id")) & F.col("declared").isNotNull() & F.col("language").isNotNull())
    counts = tested.groupBy("declared").agg(
        F.count(F.lit(1)).alias("articles"), F.count_if(F.col("declared") == F.col("language")).alias("agreeing")
    )
    return counts.withColumn("share", F.col("agreeing") / F.col("articles"))
