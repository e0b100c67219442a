"""How tags' words move: between two states of the articles, and from year to year."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tagsift.operators.articles import prepare_articles, stop_word_list
from tagsift.operators.changes import change_state
from tagsift.operators.scoring import raw_tag_word_stats, tag_word_terms
from tagsift.operators.tags import utc_day
from tagsift.sources.workspace import checkpointed

GAIN_DECIMALS = 9


def stats_around_changes(articles: DataFrame, feed: DataFrame, stop_words) -> tuple[DataFrame, DataFrame]:
    """The (tag, word) sums of the articles before and after the change feed, each in the form of ``raw_tag_word_stats``.

    Articles count once each. Those that the feed leaves alone are in both states, so one pass over all texts gives both.
    """
    words = stop_word_list(stop_words)
    state = change_state(feed).where("op is not null")
    ids = state.select("article_id")
    parts = [
        (articles.join(ids, "article_id", "left_anti").dropDuplicates(["article_id"]), True, True),
        (articles.join(ids, "article_id", "left_semi").dropDuplicates(["article_id"]), True, False),
        (state.where("op = 'upsert'"), False, True),
    ]
    terms = [
        tag_word_terms(prepare_articles(rows), words).withColumns({"_before": F.lit(before), "_after": F.lit(after)})
        for rows, before, after in parts
    ]
    sums = [
        agg
        for when in ("_before", "_after")
        for agg in (F.sum(F.when(F.col(when), F.col("tf"))).alias(f"total{when}"), F.count_if(F.col(when)).alias(f"rows{when}"))
    ]
    both = checkpointed(terms[0].unionByName(terms[1]).unionByName(terms[2]).groupBy("tag", "word").agg(*sums))
    before, after = (
        both.where(F.col(f"rows{when}") > 0).select("tag", "word", F.col(f"total{when}").alias("total_count"), F.col(f"rows{when}").alias("n_rows"))
        for when in ("_before", "_after")
    )
    return before, after


def ranking_changes(before: DataFrame, after: DataFrame, k: int = 10) -> DataFrame:
    """``ranking, tag, word, rank_before, rank_after, change`` for words in a top ``k`` whose rank differs.

    Both inputs hold ``tag, word, count_rank, tfidf_rank``. A word is ``entered`` or ``left`` where only one of its
    ranks is in the top ``k``, else ``moved``. The two states are stacked and grouped, so null tags need no join.
    """

    def ranks(table: DataFrame, count_at: str, other: str) -> DataFrame:
        both = F.array(
            F.struct(F.lit("count").alias("ranking"), F.col("count_rank").alias("rank")),
            F.struct(F.lit("tfidf").alias("ranking"), F.col("tfidf_rank").alias("rank")),
        )
        rows = table.select("tag", "word", F.inline(both)).where("rank is not null")
        return rows.select("ranking", "tag", "word", F.col("rank").alias(count_at), F.lit(None).cast("int").alias(other))

    stacked = ranks(before, "rank_before", "rank_after").unionByName(ranks(after, "rank_after", "rank_before"))
    met = stacked.groupBy("ranking", "tag", "word").agg(
        F.max("rank_before").alias("rank_before"), F.max("rank_after").alias("rank_after")
    )
    was, now = (F.coalesce(F.col(c) <= k, F.lit(False)) for c in ("rank_before", "rank_after"))
    change = F.when(now & ~was, "entered").when(was & ~now, "left").otherwise("moved")
    differs = ~F.col("rank_before").eqNullSafe(F.col("rank_after"))
    return met.where((was | now) & differs).withColumn("change", change)


def rising_words(prepared: DataFrame, stop_words, k: int = 10) -> DataFrame:
    """``tag, year, rank, word, total_count, previous_count, gain``: what gained most in a tag since the year before.

    ``prepared`` carries ``published``; rows without it are left out, and years are those of UTC. ``gain`` is the
    growth of the word's share of the tag's words. Years are compared where the tag has words in both.
    """
    dated = prepared.where(F.col("published").isNotNull()).withColumn("year", F.year(utc_day(F.col("published"))))
    sums = raw_tag_word_stats(dated, stop_words, keep=["year"]).where(F.col("word").isNotNull())
    counts = checkpointed(sums.select("tag", "year", "word", F.col("total_count").alias("n")))

    def beside_last_year(table: DataFrame, *keys: str) -> DataFrame:
        """Each year's ``now`` with the year before's as ``before``, where the year itself has rows."""
        none = F.lit(0).cast("long")
        others = [c for c in keys if c != "year"]
        now = table.select("year", *others, F.col("n").alias("now"), none.alias("before"))
        before = table.select((F.col("year") + 1).alias("year"), *others, none.alias("now"), F.col("n").alias("before"))
        both = now.unionByName(before).groupBy(*keys)
        return both.agg(F.sum("now").alias("now"), F.sum("before").alias("before")).where("now > 0")

    words = beside_last_year(counts, "tag", "year", "word")
    totals = beside_last_year(counts.groupBy("tag", "year").agg(F.sum("n").alias("n")), "tag", "year").where("before > 0")
    w, t = words.alias("w"), totals.alias("t")
    gains = w.join(t, F.col("w.tag").eqNullSafe(F.col("t.tag")) & (F.col("w.year") == F.col("t.year"))).select(
        "w.tag",
        "w.year",
        "word",
        F.col("w.now").alias("total_count"),
        F.col("w.before").alias("previous_count"),
        (F.col("w.now") / F.col("t.now") - F.col("w.before") / F.col("t.before")).alias("gain"),
    )
    key = F.round("gain", GAIN_DECIMALS)
    best = Window.partitionBy("tag", "year").orderBy(key.desc(), "word")
    ranked = gains.where(key > 0).withColumn("rank", F.row_number().over(best).cast("int")).where(F.col("rank") <= k)
    return ranked.select("tag", "year", "rank", "word", "total_count", "previous_count", "gain")
