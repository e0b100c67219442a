"""Which top words suggest tags better, those by count or those by mean TF-IDF, on held-out articles."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagsift.operators.articles import prepare_articles, tokenize_articles
from tagsift.operators.ranking import rank_by_count, rank_by_tfidf
from tagsift.operators.recommend import HOLDOUT_MODULUS, SUGGESTIONS, suggest_tags
from tagsift.operators.scoring import score_tags
from tagsift.operators.tags import article_tag_sets, article_tags
from tagsift.sources.workspace import checkpointed

TOP_WORDS = 10


def compare_suggesters(articles: DataFrame, stop_words) -> DataFrame:
    """``ranking, tag, suggested, labelled, correct, precision, recall`` over the held-out tenth of articles.

    Top words come from the other articles alone. ``count`` and ``tfidf`` suggest up to three tags by an
    article's words; ``frequent`` always suggests the three commonest tags, as a measure for both.
    """
    held_out = F.pmod("article_id", F.lit(HOLDOUT_MODULUS)) == 0
    scores = score_tags(prepare_articles(articles.where(~held_out)), stop_words)
    test = prepare_articles(articles.where(held_out))
    labels = checkpointed(article_tags(test))
    labelled = article_tag_sets(test).where(F.size("tags") > 0).select("article_id")
    tokens = checkpointed(tokenize_articles(test, stop_words).join(labelled, "article_id", "left_semi"))
    top_words = {
        "count": rank_by_count(scores.tag_word_stats, TOP_WORDS).withColumnRenamed("total_count", "total_tfidf"),
        "tfidf": rank_by_tfidf(scores.tag_word_tfidf, TOP_WORDS),
    }
    wanted = labels.groupBy("tag").agg(F.count(F.lit(1)).alias("labelled"))
    counts = {
        ranking: suggest_tags(tokens, labels, checkpointed(top))
        .groupBy("tag")
        .agg(F.count(F.lit(1)).alias("suggested"), F.count_if("already_tagged").alias("correct"))
        for ranking, top in top_words.items()
    }
    tags = scores.tag_rows.where(F.col("tag").isNotNull())
    commonest = tags.orderBy(F.desc("tagged_rows"), "tag").limit(SUGGESTIONS).select("tag")
    everywhere = commonest.withColumn("suggested", F.lit(labelled.count()))
    counts["frequent"] = everywhere.join(wanted, "tag", "left").select("tag", "suggested", F.col("labelled").alias("correct"))
    found = [
        c.join(wanted, "tag", "full").select(F.lit(ranking).alias("ranking"), "tag", "suggested", "labelled", "correct")
        for ranking, c in counts.items()
    ]
    return with_rates(reduce(DataFrame.unionByName, found).fillna(0, ["suggested", "labelled", "correct"]))


def with_rates(counts: DataFrame) -> DataFrame:
    """Add ``precision`` and ``recall``, null where nothing was suggested or labelled."""
    return counts.withColumns(
        {
            "precision": F.try_divide(F.col("correct").cast("double"), "suggested"),
            "recall": F.try_divide(F.col("correct").cast("double"), "labelled"),
        }
    )


def overall_rates(compared: DataFrame) -> DataFrame:
    """Each ranking's precision and recall over all held-out articles."""
    counts = [F.sum(c).alias(c) for c in ("suggested", "labelled", "correct")]
    return with_rates(compared.groupBy("ranking").agg(*counts))
