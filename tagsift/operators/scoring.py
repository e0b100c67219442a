"""Per-tag word statistics, vocabulary, IDF and mean TF-IDF.

Definitions (a *tagged row* is one element of an article row's tag list,
with the tag lower-cased; repeated rows and repeated tags count each time):

- ``N``                 number of tagged rows, rows without words included
- ``n_rows(t, w)``      tagged rows of tag ``t`` whose words include ``w``
- ``total_count(t, w)`` occurrences of ``w`` summed over those rows
- ``corpus_count(w)``   sum of ``total_count(t, w)`` over all tags
- ``df(w)``             sum of ``n_rows(t, w)`` over all tags
- ``idf(w)``            ``ln((N + 1) / (df(w) + 1))``
- ``total_tfidf(t, w)`` ``total_count / n_rows * idf``: the mean TF-IDF of
  ``w`` over the tag's rows containing it (a mean, despite its name)

The vocabulary keeps the ``vocab_size`` words of highest corpus count (ties
by word); words past it vanish from every score.

Plan: text is cleaned, tokenised and counted inside each article row, each task
adds up its rows by (tag, word), and these sums are aggregated once on
(tag, word), so neither the text nor a hot tag funnels into one
task. One extra marker entry per tagged row (word null) counts tagged rows
per tag in the same shuffle, which yields N. Everything else (vocabulary,
df, idf, both scores) is derived from that one aggregate.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagsift.functions.arrays import explode_rows
from tagsift.functions.text import fold_tag
from tagsift.functions.word_counts import count_words, tag_word_summer
from tagsift.operators.articles import stop_word_list, with_terms, with_tokens
from tagsift.operators.indexing import index_by_order
from tagsift.sources.workspace import checkpointed

DEFAULT_VOCAB_SIZE = 262_144

# Joins against the vocabulary broadcast it only when its size is bounded
# by the cap; an uncapped vocabulary grows with the corpus and is shuffled.
BROADCAST_VOCAB_MAX = 4_000_000


def tag_word_terms(prepared: DataFrame, stop_words, marker: bool = True) -> DataFrame:
    """Exploded (tag, word, tf) per tagged row, before any aggregation.

    With ``marker`` every tagged row also yields one (tag, null, 0) entry, so
    tagged rows without words are still counted.
    """
    rows = with_terms(with_tokens(prepared.select("tags", "text"), stop_words))
    terms = F.col("terms")
    if marker:
        mark = F.array(
            F.struct(F.lit(None).cast("string").alias("word"), F.lit(0).cast("bigint").alias("tf"))
        )
        terms = F.concat(terms, mark)
    staged = rows.select(F.transform("tags", fold_tag).alias("folded"), terms.alias("terms"))
    per_tag = explode_rows(staged, "folded", "tag", "terms")
    return explode_rows(per_tag, "terms", "t", "tag").select(
        "tag", F.col("t.word").alias("word"), F.col("t.tf").alias("tf")
    )


def raw_tag_word_stats(prepared: DataFrame, stop_words, keep: Sequence[str] = ()) -> DataFrame:
    """(tag, word, total_count, n_rows) for every word, uncapped, plus marker rows.

    Rows with a null ``word`` are the markers: their ``n_rows`` is the tag's
    number of tagged rows. ``keep`` names columns to sum by besides the tag.
    """
    rows = prepared.select(F.transform("tags", fold_tag).alias("tags"), F.col("text").cast("binary").alias("text"), *keep)
    kept = "".join(f"{c} {rows.schema[c].dataType.simpleString()}, " for c in keep)
    schema = f"tag string, {kept}word string, total_count bigint, n_rows bigint"
    sums = rows.mapInArrow(tag_word_summer(stop_word_list(stop_words)), schema)
    return sums.groupBy("tag", *keep, "word").agg(
        F.sum("total_count").alias("total_count"), F.sum("n_rows").alias("n_rows")
    )


@dataclass
class TagScores:
    """The scored corpus. Every DataFrame here is lazy over checkpointed data."""

    raw: DataFrame
    vocabulary: DataFrame
    n_docs: int
    vocab_size: int | None

    @property
    def tag_rows(self) -> DataFrame:
        """``tag`` (lower-cased, may be null), ``tagged_rows``: rows with or without words."""
        return self.raw.where(F.col("word").isNull()).select(
            "tag", F.col("n_rows").alias("tagged_rows")
        )

    def _vocab_side(self) -> DataFrame:
        side = self.vocabulary.select("word", "word_index", "df", "idf")
        if self.vocab_size is not None and self.vocab_size <= BROADCAST_VOCAB_MAX:
            side = F.broadcast(side)
        return side

    @property
    def stats(self) -> DataFrame:
        """``tag, word, word_index, total_count, n_rows, df, idf`` for vocabulary words."""
        words = self.raw.where(F.col("word").isNotNull())
        return words.join(self._vocab_side(), "word").select(
            "tag", "word", "word_index", "total_count", "n_rows", "df", "idf"
        )

    @property
    def tag_word_stats(self) -> DataFrame:
        return self.stats.select("tag", "word", "total_count", "n_rows")

    @property
    def inverse_doc_freq(self) -> DataFrame:
        return self.vocabulary.select(
            "word", "df", F.lit(self.n_docs).cast("bigint").alias("n_docs"), "idf"
        )

    @property
    def tag_word_tfidf(self) -> DataFrame:
        """``word_index, tag, total_tfidf, word`` for words with idf > 0."""
        score = F.col("total_count") / F.col("n_rows") * F.col("idf")
        return self.stats.where(F.col("idf") > 0).select(
            "word_index", "tag", score.alias("total_tfidf"), "word"
        )


def score_tags(prepared: DataFrame, stop_words, vocab_size: int | None = DEFAULT_VOCAB_SIZE) -> TagScores:
    """Score prepared articles (``tags`` array, ``text``); see the module docstring."""
    return score_stats(checkpointed(raw_tag_word_stats(prepared, stop_words)), vocab_size)


def score_stats(raw: DataFrame, vocab_size: int | None = DEFAULT_VOCAB_SIZE) -> TagScores:
    """Scores from a stored (tag, word) aggregate in the form of ``raw_tag_word_stats``."""
    n_docs = raw.where(F.col("word").isNull()).agg(F.sum("n_rows")).first()[0] or 0
    totals = (
        raw.where(F.col("word").isNotNull())
        .groupBy("word")
        .agg(F.sum("total_count").alias("corpus_count"), F.sum("n_rows").alias("df"))
    )
    indexed = index_by_order(
        totals, [F.desc("corpus_count"), F.asc("word")], "word_index", limit=vocab_size
    )
    idf = F.log(F.lit(float(n_docs + 1)) / (F.col("df") + 1).cast("double"))
    vocabulary = indexed.select(
        F.col("word_index").cast("int").alias("word_index"),
        "word",
        "corpus_count",
        "df",
        idf.alias("idf"),
    )
    return TagScores(raw=raw, vocabulary=vocabulary, n_docs=int(n_docs), vocab_size=vocab_size)


def vocabulary_table(scores: TagScores) -> DataFrame:
    return scores.vocabulary.select("word_index", "word", "corpus_count")


def doc_tfidf(prepared: DataFrame, stop_words, scores: TagScores) -> DataFrame:
    """``article_id, tag, word, tf, tfidf`` per tagged row and scored word (idf > 0).

    Repeated tagged rows give repeated rows. The vocabulary side is bounded
    by the cap and broadcast; the tagged rows are never shuffled. Words are looked
    up once per article, before they are repeated for each of its tags.
    """
    rows = prepared.select(
        "article_id", F.transform("tags", fold_tag).alias("folded"), count_words(F.col("text"), stop_word_list(stop_words)).alias("terms")
    ).where(F.size("folded") > 0)
    terms = explode_rows(rows, "terms", "t", "article_id", "folded").select(
        "article_id", "folded", F.col("t.word").alias("word"), F.col("t.tf").alias("tf")
    )
    vocab = scores._vocab_side().where(F.col("idf") > 0).select("word", "idf")
    scored = terms.join(vocab, "word").withColumn("tfidf", F.col("tf") * F.col("idf"))
    return explode_rows(scored, "folded", "tag", "article_id", "word", "tf", "tfidf").select("article_id", "tag", "word", "tf", "tfidf")
