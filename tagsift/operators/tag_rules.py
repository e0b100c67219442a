"""Which sets of tags nearly always come with a further tag.

Sets of tags that occur together often enough are found by FP-growth, which grows them from a compressed
tree of the articles and never lists sets that no article has. Rules follow from the counts of the sets.
"""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagsift.sources.workspace import checkpointed

MIN_ARTICLES = 5
MIN_CONFIDENCE = 0.5


def frequent_tag_sets(tag_sets: DataFrame, n_articles: int, min_articles: int = MIN_ARTICLES) -> DataFrame:
    """``tags, articles``: every set of tags, in ascending order, that ``min_articles`` articles have."""
    # Half an article less, so that rounding can't raise the least count.
    model = FPGrowth(itemsCol="tags", minSupport=min(1.0, (min_articles - 0.5) / max(1, n_articles)), minConfidence=1.0).fit(tag_sets)
    sets = model.freqItemsets.select(F.sort_array("items").alias("tags"), F.col("freq").alias("articles"))
    return sets.where(F.col("articles") >= min_articles)


def tag_rules(tag_sets: DataFrame, min_articles: int = MIN_ARTICLES, min_confidence: float = MIN_CONFIDENCE) -> DataFrame:
    """``if_tags, then_tag, articles, confidence, lift`` of rules from a set of tags to one further tag.

    ``tag_sets`` has each article's distinct ``tags``, which may be empty. ``articles`` have the set and the further tag;
    ``confidence`` is their share of those with the set, and ``lift`` compares it with the further tag's share of all articles.
    A rule is left out if a part of its set leads to the same tag with equal or higher confidence.
    """
    tag_sets = checkpointed(tag_sets.select("tags"))
    n_articles = tag_sets.count()
    sets = checkpointed(frequent_tag_sets(tag_sets, n_articles, min_articles))
    split = sets.where(F.size("tags") > 1).select("tags", "articles", F.explode("tags").alias("then_tag"))
    split = split.select(F.array_remove("tags", F.col("then_tag")).alias("if_tags"), "then_tag", "articles")
    of_set = sets.select(F.col("tags").alias("if_tags"), F.col("articles").alias("_with_set"))
    of_tag = sets.where(F.size("tags") == 1).select(F.col("tags")[0].alias("then_tag"), F.col("articles").alias("_with_tag"))
    confidence = F.col("articles") / F.col("_with_set")
    rules = checkpointed(
        split.join(of_set, "if_tags").join(of_tag, "then_tag").select(
            "if_tags", "then_tag", "articles", confidence.alias("confidence"), (confidence / (F.col("_with_tag") / F.lit(n_articles))).alias("lift")
        ).where(F.col("confidence") >= min_confidence)
    )
    # Every part of a set but the whole and nothing, one bit of a number per tag.
    last = (F.pow(F.lit(2), F.size("if_tags")) - 2).cast("long")
    held = lambda mask: F.filter("if_tags", lambda tag, i: F.call_function("getbit", mask, i) == 1)
    larger = rules.where(F.size("if_tags") > 1)
    parts = larger.select("if_tags", "then_tag", "confidence", F.explode(F.transform(F.sequence(F.lit(1).cast("long"), last), held)).alias("part"))
    smaller = rules.select(F.col("if_tags").alias("part"), "then_tag", F.col("confidence").alias("_of_part"))
    needless = parts.join(smaller, ["part", "then_tag"]).where("_of_part >= confidence").select("if_tags", "then_tag").distinct()
    return rules.join(needless, ["if_tags", "then_tag"], "left_anti").select("if_tags", "then_tag", "articles", "confidence", "lift")
