"""Tag, ranking and analysis operators on small inputs built here, odd rows included."""

import math

import pytest
from pyspark.sql import functions as F

from tagsift.operators import analysis, approx, pairs
from tagsift.operators.articles import prepare_articles, tagged_rows
from tagsift.operators.indexing import index_by_order
from tagsift.operators.ranking import rank_by_count
from tagsift.operators.scoring import score_tags
from tagsift.operators.tags import frequent_tags, restrict_to_tags, tag_distribution, top_tags


def _arts(spark, rows):
    return spark.createDataFrame(rows, "article_id long, text string, tags string")


def test_distribution_order_threshold_and_top_tags(spark):
    dist = spark.createDataFrame(
        [("AI", 40), ("ai", 35), ("B", 31), ("C", 30), (None, 50), ("D", 31)], "tag string, count long"
    )
    assert {r.tag for r in frequent_tags(dist).collect()} == {"AI", "ai", "B", "D", None}
    top = {r.tag: (r.position, r["count"]) for r in top_tags(dist, 3).collect()}
    # 'AI' and 'ai' fold together; the null tag never counts as a top tag
    assert top == {"ai": (1, 75), "b": (3, 31)}


def test_distribution_sort_and_null_tag(spark):
    arts = _arts(spark, [(1, "x", "['A', None]"), (2, "y", "['B', 'A']"), (3, "z", "['C']")])
    rows = [(r.tag, r["count"]) for r in tag_distribution(tagged_rows(prepare_articles(arts))).collect()]
    assert rows == [("C", 1), ("B", 1), (None, 1), ("A", 2)]


def test_repeated_tag_gives_two_rows(spark):
    arts = _arts(spark, [(1, "x", "['A', 'A']")])
    assert tagged_rows(prepare_articles(arts)).count() == 2


def test_vocabulary_cap_keeps_highest_corpus_count(spark):
    arts = _arts(spark, [(1, "a a a a a b", "['t']"), (2, "b", "['u']"), (3, "b", "['v']")])
    scores = score_tags(prepare_articles(arts), [], vocab_size=1)
    assert [r.word for r in scores.vocabulary.collect()] == ["a"]
    assert {r.word for r in scores.tag_word_stats.collect()} == {"a"}


def test_idf_counts_documents_without_words(spark):
    arts = _arts(
        spark, [(1, "x x y", "['a']"), (2, "x z", "['b']"), (3, "123", "['c']"), (4, "z z z x", "['d']")]
    )
    scores = score_tags(prepare_articles(arts), [""])
    assert scores.n_docs == 4
    idf = {r.word: r.idf for r in scores.inverse_doc_freq.collect()}
    assert idf == pytest.approx({"x": 0.223144, "z": 0.510826, "y": 0.916291}, abs=1e-6)


def test_top_k_shorter_than_k(spark):
    stats = spark.createDataFrame([("t", "a", 2), ("t", "b", 1)], "tag string, word string, total_count long")
    assert rank_by_count(stats, 3).count() == 2


def test_standout_thresholds_are_strict(spark):
    paired = spark.createDataFrame(
        [("t", "a", 600, 100.0), ("t", "b", 601, 1.0), ("t", "c", 1, 100.5), ("t", "d", 601, 101.0)],
        "tag string, word string, total_count long, total_tfidf double",
    )
    got = {r.word: (r.high_tfidf, r.high_count) for r in analysis.standout_words(paired).collect()}
    assert got == {"b": (False, True), "c": (True, False), "d": (True, True)}


def test_matrix_zero_means_not_in_top_list(spark):
    top = spark.createDataFrame(
        [("x", "w", 5, 1), ("y", "v", 9, 1)], "tag string, word string, total_count long, rank int"
    )
    tags = spark.createDataFrame([("x",), ("y",)], "tag string")
    grid = {(r.word, r.tag): r.value for r in analysis.word_tag_matrix(top, tags, "total_count", F.lit(0).cast("bigint")).collect()}
    assert grid == {("w", "x"): 5, ("w", "y"): 0, ("v", "x"): 0, ("v", "y"): 9}


def test_correlation_is_null_for_one_row_or_constant(spark):
    paired = spark.createDataFrame(
        [("one", 1, 2.0), ("flat", 3, 1.0), ("flat", 3, 2.0), ("line", 1, 1.0), ("line", 2, 2.0)],
        "tag string, total_count long, total_tfidf double",
    )
    got = {r.tag: r.correlation for r in analysis.count_tfidf_correlation(paired).collect()}
    assert got["one"] is None and got["flat"] is None
    assert got["line"] == pytest.approx(1.0)


def test_restrict_keeps_rows_once_and_column_order(spark):
    top = spark.createDataFrame([(1, "ai", 2.0, "w", 1)], "word_index int, tag string, total_tfidf double, word string, rank int")
    tags = spark.createDataFrame([("ai",), ("ai",)], "tag string")
    out = restrict_to_tags(top, tags)
    assert out.columns == top.columns and out.count() == 1


def test_shared_top_words_counts_null_tag(spark):
    top = spark.createDataFrame([("a", "w"), (None, "w"), ("b", "w"), ("a", "v")], "tag string, word string")
    got = {r.word: (r.tag_count, r.tags) for r in analysis.shared_top_words(top).collect()}
    assert got == {"w": (3, ["a", "b", None]), "v": (1, ["a"])}


def test_compare_rankings_membership(spark):
    count = spark.createDataFrame([(None, "a", 5, 1), ("t", "b", 3, 1)], "tag string, word string, total_count long, rank int")
    tfidf = spark.createDataFrame([(1, None, 2.0, "a", 1), (2, "t", 1.0, "c", 1)], "word_index int, tag string, total_tfidf double, word string, rank int")
    got = {(r.tag, r.word): r.membership for r in analysis.compare_rankings(count, tfidf).collect()}
    assert got == {(None, "a"): "both", ("t", "b"): "count_only", ("t", "c"): "tfidf_only"}


def test_index_by_order_is_dense_and_ordered(spark):
    df = spark.range(0, 5000).select((F.col("id") * 7919 % 5000).alias("k")).repartition(13)
    got = [(r.k, r["index"]) for r in index_by_order(df, [F.desc("k")], "index", limit=1234).collect()]
    assert sorted(got, key=lambda x: x[1]) == [(4999 - i, i) for i in range(1234)]


def test_cooccurrence_and_components(spark):
    rows = [(i, "x", "['A', 'B']") for i in range(5)] + [(9, "x", "['B', 'c', 'b']"), (9, "x", "['B', 'c', 'b']")]
    rows += [(20, "x", "['D']")]
    prepared = prepare_articles(_arts(spark, rows))
    co = {(r.tag_a, r.tag_b): (r.articles, r.jaccard) for r in pairs.tag_cooccurrence(prepared).collect()}
    assert co == {("a", "b"): (5, 5 / 6), ("b", "c"): (1, 1 / 6)}
    comp = {r.tag: (r.component, r.size) for r in pairs.tag_components(tagged_rows(prepared), pairs.tag_cooccurrence(prepared)).collect()}
    assert comp == {"a": ("a", 2), "b": ("a", 2), "c": ("c", 1), "d": ("d", 1)}


def test_approx_summaries_within_bounds(spark):
    rows = [("t", f"w{i % 997}") for i in range(20000)] + [("u", None)]
    terms = spark.createDataFrame(rows, "tag string, word string")
    got = {r.tag: r.approx_words for r in approx.approx_distinct_words(terms).collect()}
    assert abs(got["t"] - 997) <= 0.05 * 997 and got["u"] == 0
    scores = spark.createDataFrame([("t", float(i)) for i in range(1, 1001)], "tag string, total_tfidf double")
    q = approx.score_quantiles(scores).first()
    assert q.words == 1000 and abs(q.p50 - 500) <= 10 and abs(q.p90 - 900) <= 10


def test_first_rows_is_the_ordered_prefix(spark):
    from tagsift.operators.audit import first_rows

    ids = [(i * 37) % 1000 for i in range(1000)] + [5, 5, 7]
    df = spark.createDataFrame([(i, f"t{i}") for i in ids], "article_id long, text string").repartition(7)
    got = [r.article_id for r in first_rows(df, "article_id", 50).collect()]
    assert sorted(got) == sorted(ids)[:50]
    assert first_rows(df, "article_id", 5000).count() == len(ids)


def test_a_long_chain_is_one_component(spark):
    from tagsift.operators.pairs import connected_components

    names = [f"t{i:04d}" for i in range(301)]
    nodes = spark.createDataFrame([(n,) for n in [*names, "alone"]], "node string")
    edges = spark.createDataFrame(list(zip(names[1:], names, strict=False)), "src string, dst string")
    found = dict(connected_components(nodes, edges).collect())
    assert found == {**dict.fromkeys(names, "t0000"), "alone": "alone"}


def test_constant_column_has_no_correlation(spark):
    from pyspark.sql import functions as F

    from tagsift.operators.analysis import count_tfidf_correlation

    rows = spark.range(149, numPartitions=3).select(
        F.lit("a").alias("tag"), F.lit(7).alias("total_count"), (F.col("id") / 3).alias("total_tfidf")
    )
    assert count_tfidf_correlation(rows).first()["correlation"] is None
