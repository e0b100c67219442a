"""Tag-to-tag relations: co-occurrence, connected clusters, profile similarity."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagsift.functions.arrays import explode_rows
from tagsift.operators.components import components
from tagsift.operators.tags import article_tag_sets
from tagsift.sources.workspace import checkpointed

MIN_SHARED_ARTICLES = 5


def _pairs_in_row(sets: DataFrame, array_col: str, *keep: str) -> DataFrame:
    """Every unordered pair (a < b) of one row's distinct, sorted elements."""
    s = F.array_sort(F.col(array_col))
    staged = sets.select(*keep, s.alias("_s"))
    left = staged.select(*keep, "_s", F.posexplode("_s").alias("_i", "tag_a"))
    both = left.select(*keep, "_i", "tag_a", F.posexplode("_s").alias("_j", "tag_b"))
    return both.where(F.col("_i") < F.col("_j")).select(*keep, "tag_a", "tag_b")


def tag_cooccurrence(prepared: DataFrame) -> DataFrame:
    """``tag_a, tag_b, articles, jaccard`` for tags sharing at least one article.

    Each article counts once, with its distinct non-null lower-cased tags;
    pairs are formed inside each article's (short) tag set and counted with
    map-side partial aggregation.
    """
    sets = article_tag_sets(prepared).persist()
    per_tag = explode_rows(sets, "tags", "tag", "article_id").groupBy("tag").agg(
        F.count(F.lit(1)).alias("n")
    )
    pair_counts = (
        _pairs_in_row(sets, "tags", "article_id")
        .groupBy("tag_a", "tag_b")
        .agg(F.count(F.lit(1)).alias("articles"))
    )
    a = per_tag.select(F.col("tag").alias("tag_a"), F.col("n").alias("n_a"))
    b = per_tag.select(F.col("tag").alias("tag_b"), F.col("n").alias("n_b"))
    joined = pair_counts.join(a, "tag_a").join(b, "tag_b")
    jaccard = F.col("articles") / (F.col("n_a") + F.col("n_b") - F.col("articles"))
    return joined.select("tag_a", "tag_b", "articles", jaccard.cast("double").alias("jaccard"))


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """``node, component``: each node labelled by the smallest node of its component.

    ``edges`` (``src, dst``) may form chains of any length; nodes without edges label themselves.
    """
    labels = components(edges.select(F.col("src").alias("a"), F.col("dst").alias("b")))
    return nodes.join(labels, "node", "left").select("node", F.coalesce("component", "node").alias("component"))


def tag_components(
    tagged: DataFrame, cooccurrence: DataFrame, min_articles: int = MIN_SHARED_ARTICLES
) -> DataFrame:
    """``tag, component, size``: clusters of tags joined by >= ``min_articles`` shared articles."""
    nodes = tagged.where(F.col("tag_folded").isNotNull()).select(
        F.col("tag_folded").alias("node")
    ).distinct()
    edges = cooccurrence.where(F.col("articles") >= min_articles).select(
        F.col("tag_a").alias("src"), F.col("tag_b").alias("dst")
    )
    labels = connected_components(nodes, edges)
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return labels.join(sizes, "component").select(
        F.col("node").alias("tag"), "component", "size"
    )


# Profile rows one bucket of words may hold; more rows mean more buckets.
SIMILARITY_ROWS_PER_BUCKET = 2_000_000
# Matrix cells (float64) one dense block may hold inside a task: 32 MB.
_BLOCK_CELLS = 4_000_000

SIMILARITY_PARTIAL_SCHEMA = "tag_a string, tag_b string, shared_words long, dot double"


def _make_bucket_gram(block_cells: int):
    """Build the per-bucket function as a closure.

    A closure is shipped to executors by value, so the tasks need only numpy
    and pandas installed, not this package. ``block_cells`` bounds the
    matrix cells one dense block may hold.
    """
    import numpy as np
    import pandas as pd

    def bucket_gram(pdf: pd.DataFrame) -> pd.DataFrame:
        """Partial dot products and shared-word counts of every tag pair in one word bucket.

        The bucket's profile rows form a sparse words-by-tags matrix X; the
        result is the upper triangle of X^T X (dots) and of P^T P with P the
        presence pattern of X (shared words), computed densely in blocks of
        tags and chunks of words so memory stays within ``block_cells``
        cells however many words or tags the bucket holds. Only pairs sharing
        a word in this bucket are returned. Tags sort by code point, as Spark
        compares strings.
        """
        tag_names, tag_idx = np.unique(pdf["tag"].to_numpy(dtype=object), return_inverse=True)
        _, word_idx = np.unique(pdf["word"].to_numpy(dtype=object), return_inverse=True)
        values = pdf["total_tfidf"].to_numpy(dtype=np.float64)
        order = np.argsort(word_idx, kind="stable")
        word_idx, tag_idx, values = word_idx[order], tag_idx[order], values[order]
        n_tags = len(tag_names)
        n_words = int(word_idx[-1]) + 1 if len(word_idx) else 0
        chunk = max(1, block_cells // max(n_tags, 1))
        bounds = np.searchsorted(word_idx, np.arange(0, n_words + chunk, chunk))
        out = []
        for a0 in range(0, n_tags, chunk):
            a1 = min(a0 + chunk, n_tags)
            dots = np.zeros((a1 - a0, n_tags))
            shared = np.zeros((a1 - a0, n_tags))
            for lo, hi in zip(bounds[:-1], bounds[1:]):
                if lo == hi:
                    continue
                rows = word_idx[lo:hi] - word_idx[lo]
                x = np.zeros((int(rows[-1]) + 1, n_tags))
                x[rows, tag_idx[lo:hi]] = values[lo:hi]
                present = (x != 0).astype(np.float64)
                x_block = x[:, a0:a1]
                if not x_block.any():
                    continue
                dots += x_block.T @ x
                shared += present[:, a0:a1].T @ present
            i, j = np.nonzero(shared)
            upper = (i + a0) < j
            i, j = i[upper], j[upper]
            out.append(
                pd.DataFrame(
                    {
                        "tag_a": tag_names[i + a0],
                        "tag_b": tag_names[j],
                        "shared_words": shared[i, j].astype(np.int64),
                        "dot": dots[i, j],
                    }
                )
            )
        if not out:
            return pd.DataFrame({"tag_a": [], "tag_b": [], "shared_words": [], "dot": []}).astype(
                {"tag_a": object, "tag_b": object, "shared_words": np.int64, "dot": np.float64}
            )
        return pd.concat(out, ignore_index=True)

    return bucket_gram


def tag_similarity(tfidf: DataFrame, buckets: int | None = None) -> DataFrame:
    """``tag_a, tag_b, shared_words, cosine`` between tags' mean TF-IDF word profiles.

    ``tfidf`` holds one row per (tag, word) with a positive ``total_tfidf``.
    A self-join on word would emit every pair of tags holding a word, so a
    common word held by every tag would put (number of tags)^2 rows into one
    task. Instead the words are hashed into buckets and each bucket's task
    sums its words' products into one partial Gram matrix of the tags
    (see :func:`_make_bucket_gram`); a bucket emits at most one row per tag pair
    however many words it holds, and the partials are summed per pair with
    map-side aggregation. The bucket count grows with the number of profile
    rows, so no bucket outgrows a task.
    """
    prof = tfidf.where(F.col("tag").isNotNull()).select("tag", "word", "total_tfidf")
    prof = checkpointed(prof)
    spark = prof.sparkSession
    if buckets is None:
        floor = int(spark.conf.get("spark.sql.shuffle.partitions"))
        buckets = max(floor, -(-prof.count() // SIMILARITY_ROWS_PER_BUCKET))
    norms = prof.groupBy("tag").agg(F.sqrt(F.sum(F.col("total_tfidf") ** 2)).alias("norm"))
    bucket = F.pmod(F.xxhash64("word"), F.lit(buckets))
    partial = (
        prof.withColumn("_bucket", bucket)
        .groupBy("_bucket")
        .applyInPandas(_make_bucket_gram(_BLOCK_CELLS), SIMILARITY_PARTIAL_SCHEMA)
    )
    dots = partial.groupBy("tag_a", "tag_b").agg(
        F.sum("shared_words").alias("shared_words"), F.sum("dot").alias("dot")
    )
    na = norms.select(F.col("tag").alias("tag_a"), F.col("norm").alias("na"))
    nb = norms.select(F.col("tag").alias("tag_b"), F.col("norm").alias("nb"))
    return dots.join(na, "tag_a").join(nb, "tag_b").select(
        "tag_a",
        "tag_b",
        F.col("shared_words").cast("bigint").alias("shared_words"),
        (F.col("dot") / (F.col("na") * F.col("nb"))).alias("cosine"),
    )
