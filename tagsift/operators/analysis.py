"""Analyses over the rankings: matrices, weight maps, pairings, comparisons.

Most inputs here are top-k tables (k words per tag) or the per-tag rankings;
the (tag, word) rankings come from one window pass partitioned by tag.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tagsift.operators.ranking import TFIDF_DECIMALS

STANDOUT_TFIDF_OVER = 100.0
STANDOUT_COUNT_OVER = 600


def rank_both(stats: DataFrame, groups: Sequence[str] = ("tag",)) -> DataFrame:
    """Both rankings of every (tag, word) in one pass.

    ``tag, word, word_index, total_count, count_rank, total_tfidf, tfidf_rank``, with the columns of
    ``groups`` in place of ``tag`` and ``word_index`` only where ``stats`` has it;
    ``total_tfidf`` and ``tfidf_rank`` are null where the word's idf is 0.
    Both windows share the partitioning by tag, so this costs one shuffle.
    Words with a score sort before those without, so the TF-IDF row numbers
    of scored words are exactly their ranks among scored words.
    """
    scored = F.col("idf") > 0
    tfidf = F.when(scored, F.col("total_count") / F.col("n_rows") * F.col("idf"))
    keys = [*groups, "word", *[c for c in ["word_index"] if c in stats.columns]]
    by_count = Window.partitionBy(*groups).orderBy(F.desc("total_count"), F.asc("word"))
    by_tfidf = Window.partitionBy(*groups).orderBy(
        F.desc("_scored"), F.desc("_key"), F.asc("word")
    )
    staged = stats.select(
        *keys,
        "total_count",
        tfidf.alias("total_tfidf"),
        scored.alias("_scored"),
        F.round(tfidf, TFIDF_DECIMALS).alias("_key"),
    )
    return staged.select(
        *keys,
        "total_count",
        F.row_number().over(by_count).cast("int").alias("count_rank"),
        "total_tfidf",
        F.when(F.col("_scored"), F.row_number().over(by_tfidf)).cast("int").alias("tfidf_rank"),
    )


def count_vs_tfidf(ranked: DataFrame) -> DataFrame:
    """Each tag's words with both a count and a TF-IDF (words with idf 0 drop out)."""
    return ranked.where(F.col("tfidf_rank").isNotNull()).select(
        "tag", "word", "total_count", "count_rank", "total_tfidf", "tfidf_rank"
    )


def tag_slice(ranked: DataFrame, tag: str) -> DataFrame:
    """One lower-cased tag's full word list with both scores and ranks."""
    return ranked.where(F.col("tag") == F.lit(tag)).select(
        "word", "total_count", "count_rank", "total_tfidf", "tfidf_rank"
    )


def standout_words(
    paired: DataFrame,
    tfidf_over: float = STANDOUT_TFIDF_OVER,
    count_over: int = STANDOUT_COUNT_OVER,
) -> DataFrame:
    """Words whose mean TF-IDF or count is strictly above a threshold, with flags."""
    flagged = paired.select(
        "tag",
        "word",
        "total_count",
        "total_tfidf",
        (F.col("total_tfidf") > tfidf_over).alias("high_tfidf"),
        (F.col("total_count") > count_over).alias("high_count"),
    )
    return flagged.where(F.col("high_tfidf") | F.col("high_count"))


def word_tag_matrix(
    top: DataFrame, tags: DataFrame, value_col: str, zero: Column
) -> DataFrame:
    """Long-form word x tag grid over the top tags, 0 where a word is not in a tag's list.

    ``top`` is a top-k table; ``tags`` a top-n tag list, whose (at most n)
    names are fetched to label the grid, as a pivot does. Each word gathers
    its values into a map and looks every tag up in it, so the grid needs
    no cross join.
    """
    names = [r.tag for r in tags.select("tag").distinct().collect()]
    names = sorted(n for n in names if n is not None)
    restricted = top.join(F.broadcast(tags.select("tag")), "tag", "left_semi")
    per_word = restricted.groupBy("word").agg(
        F.map_from_entries(F.collect_list(F.struct("tag", value_col))).alias("_values")
    )
    tag_array = F.array(*[F.lit(n) for n in names]).cast("array<string>")
    return per_word.select("word", F.explode(tag_array).alias("tag"), "_values").select(
        "word", "tag", F.coalesce(F.element_at("_values", F.col("tag")), zero).alias("value")
    )


def word_weights(top: DataFrame, value_col: str) -> DataFrame:
    """``tag, weights``: a map from each of a tag's top words to its score."""
    return top.groupBy("tag").agg(
        F.map_from_entries(F.collect_list(F.struct("word", value_col))).alias("weights")
    )


def compare_rankings(count_top: DataFrame, tfidf_top: DataFrame) -> DataFrame:
    """Two top-k lists side by side, marking each word ``both``, ``count_only`` or ``tfidf_only``.

    A union and a group by (tag, word) match the lists; a group treats the
    null tag as one key, as the match requires.
    """
    left = count_top.select(
        "tag",
        "word",
        F.col("rank").alias("count_rank"),
        F.lit(None).cast("int").alias("tfidf_rank"),
        "total_count",
        F.lit(None).cast("double").alias("total_tfidf"),
    )
    right = tfidf_top.select(
        "tag",
        "word",
        F.lit(None).cast("int").alias("count_rank"),
        F.col("rank").alias("tfidf_rank"),
        F.lit(None).cast("bigint").alias("total_count"),
        "total_tfidf",
    )
    merged = left.unionByName(right).groupBy("tag", "word").agg(
        F.max("count_rank").alias("count_rank"),
        F.max("tfidf_rank").alias("tfidf_rank"),
        F.max("total_count").alias("total_count"),
        F.max("total_tfidf").alias("total_tfidf"),
    )
    membership = (
        F.when(F.col("count_rank").isNotNull() & F.col("tfidf_rank").isNotNull(), "both")
        .when(F.col("count_rank").isNotNull(), "count_only")
        .otherwise("tfidf_only")
    )
    return merged.withColumn("membership", membership)


def shared_top_words(top: DataFrame) -> DataFrame:
    """``word, tag_count, tags``: how many tags (null as one) hold the word in their top list."""
    has_null = F.max(F.col("tag").isNull().cast("int"))
    agg = top.groupBy("word").agg(
        F.array_sort(F.collect_set("tag")).alias("_tags"), has_null.alias("_null")
    )
    tags = F.when(
        F.col("_null") == 1, F.concat("_tags", F.array(F.lit(None).cast("string")))
    ).otherwise(F.col("_tags"))
    return agg.select(
        "word",
        (F.size("_tags") + F.col("_null")).cast("bigint").alias("tag_count"),
        tags.alias("tags"),
    )


def count_tfidf_correlation(paired: DataFrame) -> DataFrame:
    """Per tag, population Pearson correlation of total_count and total_tfidf.

    Null (never an error) when the tag has one row or a constant column.
    """
    x = F.col("total_count").cast("double")
    y = F.col("total_tfidf")
    # Merged partial deviations of a constant column need not be exactly zero, so compare its ends.
    varies = (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
    return paired.groupBy("tag").agg(
        F.count(F.lit(1)).alias("words"),
        F.when(varies, F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y))).alias("correlation"),
    )


def top_doc_words(doc_scores: DataFrame, k: int = 3) -> DataFrame:
    """Each tag's k highest single-row TF-IDF weights; ties by word, then article_id."""
    w = Window.partitionBy("tag").orderBy(
        F.desc(F.round("tfidf", TFIDF_DECIMALS)), F.asc("word"), F.asc("article_id")
    )
    ranked = doc_scores.withColumn("rank", F.row_number().over(w).cast("int"))
    return ranked.where(F.col("rank") <= k).select("tag", "rank", "article_id", "word", "tf", "tfidf")


def tag_vocabulary_size(tag_rows: DataFrame, stats: DataFrame) -> DataFrame:
    """``tag, tagged_rows, tokens, distinct_words, tfidf_words`` per lower-cased tag."""
    per_tag = stats.groupBy("tag").agg(
        F.sum("total_count").alias("tokens"),
        F.count(F.lit(1)).alias("distinct_words"),
        F.count(F.when(F.col("idf") > 0, True)).alias("tfidf_words"),
    )
    joined = tag_rows.join(per_tag, tag_rows["tag"].eqNullSafe(per_tag["tag"]), "left")
    return joined.select(
        tag_rows["tag"],
        "tagged_rows",
        F.coalesce("tokens", F.lit(0)).cast("bigint").alias("tokens"),
        F.coalesce("distinct_words", F.lit(0)).cast("bigint").alias("distinct_words"),
        F.coalesce("tfidf_words", F.lit(0)).cast("bigint").alias("tfidf_words"),
    )


def top_word_overlap(tags: DataFrame, count_top: DataFrame, tfidf_top: DataFrame) -> DataFrame:
    """For each pair of the top tags, how many top words they share, by count and by TF-IDF.

    Every pair of the (at most n) top tags is present, sharing or not.
    """
    tag_list = tags.agg(F.array_sort(F.collect_set("tag")).alias("_tags"))
    pairs = (
        tag_list.select(F.posexplode("_tags").alias("_i", "tag_a"), "_tags")
        .select("_i", "tag_a", F.posexplode("_tags").alias("_j", "tag_b"))
        .where(F.col("_i") < F.col("_j"))
        .select("tag_a", "tag_b")
    )

    def shared(top: DataFrame, name: str) -> DataFrame:
        rows = top.join(F.broadcast(tags.select("tag")), "tag", "left_semi").select("tag", "word")
        a = rows.select(F.col("tag").alias("tag_a"), "word")
        b = rows.select(F.col("tag").alias("tag_b"), "word")
        return (
            a.join(b, "word")
            .where(F.col("tag_a") < F.col("tag_b"))
            .groupBy("tag_a", "tag_b")
            .agg(F.count(F.lit(1)).alias(name))
        )

    out = pairs.join(shared(count_top, "shared_by_count"), ["tag_a", "tag_b"], "left").join(
        shared(tfidf_top, "shared_by_tfidf"), ["tag_a", "tag_b"], "left"
    )
    return out.select(
        "tag_a",
        "tag_b",
        F.coalesce("shared_by_count", F.lit(0)).cast("bigint").alias("shared_by_count"),
        F.coalesce("shared_by_tfidf", F.lit(0)).cast("bigint").alias("shared_by_tfidf"),
    )


LIFT_DECIMALS = 9


def tag_word_lift(stats: DataFrame, smoothing: float = 1.0) -> DataFrame:
    """``tag, word, total_count, lift, rank``: how much more a tag uses a word than the corpus.

    ``stats`` holds ``tag, word, total_count`` for the scored vocabulary.
    With V scored words, T(t) a tag's word occurrences and C all occurrences,
    ``lift = ((total_count + a) / (T(t) + a V)) / ((corpus_count + a) / (C + a V))``
    with additive smoothing ``a``, so a word seen once in a small tag does not
    outrank the tag's staple words the way a raw ratio would. Ranks are per
    tag by descending lift (rounded to 9 decimals), ties by word. The per-tag
    and per-word totals are aggregates joined back on their keys; only the
    full ranking sorts a tag's words in one task, bounded by the vocabulary
    cap.
    """
    base = stats.select("tag", "word", "total_count")
    per_tag = base.groupBy(F.col("tag").alias("_tag")).agg(F.sum("total_count").alias("_t"))
    per_word = base.groupBy(F.col("word").alias("_word")).agg(F.sum("total_count").alias("_corpus"))
    # Two numbers for the whole corpus, read once on the driver.
    totals = per_word.agg(F.sum("_corpus").alias("c"), F.count(F.lit(1)).alias("v")).first()
    c, v = float(totals.c or 0), float(totals.v)
    a = float(smoothing)
    in_tag = (F.col("total_count") + a) / (F.col("_t") + F.lit(a * v))
    in_corpus = (F.col("_corpus") + a) / F.lit(c + a * v)
    scored = (
        base.join(per_tag, F.col("tag").eqNullSafe(F.col("_tag")))
        .join(per_word, F.col("word") == F.col("_word"))
        .select("tag", "word", "total_count", (in_tag / in_corpus).alias("lift"))
    )
    w = Window.partitionBy("tag").orderBy(F.desc(F.round("lift", LIFT_DECIMALS)), F.asc("word"))
    return scored.withColumn("rank", F.row_number().over(w).cast("int"))
