"""Approximate per-tag summaries with bounded memory per group.

Every summary here is a mergeable sketch computed with map-side partial
aggregation: HyperLogLog++ for distinct words, frequent items for top words and a
quantile summary for score percentiles. No group is ever gathered whole into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# HyperLogLog++ relative standard deviation: 1%, so a 5% error is 5 sigma.
DISTINCT_RSD = 0.01
# Words that a tag's frequent-items sketch tracks: counts are right to 0.035% of the tag's words.
TRACKED_WORDS = 10_000
# Quantile summary accuracy: rank error at most 1/1000 of a tag's rows.
QUANTILE_ACCURACY = 1000


def approx_distinct_words(terms: DataFrame) -> DataFrame:
    """``tag, approx_words`` from exploded (tag, word) rows; null words (markers) count 0."""
    return terms.groupBy("tag").agg(
        F.approx_count_distinct("word", rsd=DISTINCT_RSD).cast("double").alias("approx_words")
    )


def heavy_hitters(terms: DataFrame, k: int = 10, tracked: int = TRACKED_WORDS) -> DataFrame:
    """``tag, word, est_count``: each tag's k most frequent words, from exploded (tag, word, tf) rows.

    A frequent-items sketch per tag tracks ``tracked`` words at most, however many the tag has. Tasks
    build sketches of their own rows, and only sketches are moved. A count is off by at most
    3.5 / ``tracked`` of the tag's word occurrences, and exact while all of a tag's words are tracked.
    """
    each = F.explode(F.array_repeat("word", F.col("tf").cast("int")))
    words = terms.where(F.col("word").isNotNull()).select("tag", each.alias("word"))
    top = F.call_function("approx_top_k", F.col("word"), F.lit(k), F.lit(tracked))
    return words.groupBy("tag").agg(top.alias("top")).select("tag", F.inline("top").alias("word", "est_count"))


def score_quantiles(tfidf: DataFrame) -> DataFrame:
    """``tag, words, p50, p90`` of mean TF-IDF over each tag's words."""
    q = F.percentile_approx("total_tfidf", [0.5, 0.9], QUANTILE_ACCURACY)
    return tfidf.groupBy("tag").agg(F.count(F.lit(1)).alias("words"), q.alias("_q")).select(
        "tag", "words", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90")
    )
