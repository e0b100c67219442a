"""Physical plans: pruned scans, no row-at-a-time Python, bounded top-k, bounded broadcasts."""

import re

import pytest

from data_folder import data_root
from tagsift.operators.analysis import rank_both
from tagsift.operators.articles import prepare_articles, tagged_rows
from tagsift.operators.ranking import rank_by_count, rank_by_tfidf
from tagsift.operators.scoring import raw_tag_word_stats, score_tags
from tagsift.operators.tags import tag_distribution
from tagsift.sources.tables import read_articles, read_stop_words


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def scored(spark):
    d = f"{data_root()}/sf0.001"
    prepared = prepare_articles(read_articles(spark, d))
    return prepared, score_tags(prepared, read_stop_words(spark, d))


def test_scan_reads_only_needed_columns(spark, scored):
    prepared, _ = scored
    plan = _plan(raw_tag_word_stats(prepared, ["the"]))
    assert "ReadSchema: struct<text:string,tags:string>" in plan
    assert "PushedFilters: [IsNotNull(text), IsNotNull(tags)]" in plan


def test_python_runs_once_and_batched(spark, scored):
    prepared, _ = scored
    plan = _plan(raw_tag_word_stats(prepared, ["the"]))
    assert "BatchEvalPython" not in plan
    assert plan.count("ArrowEvalPython") == 1


def test_tag_distribution_aggregates_map_side(spark, scored):
    prepared, _ = scored
    plan = _plan(tag_distribution(tagged_rows(prepared)))
    assert "partial_count" in plan


def test_top_k_uses_window_group_limit(scored):
    _, scores = scored
    assert "WindowGroupLimit" in _plan(rank_by_count(scores.stats, 3))
    assert "WindowGroupLimit" in _plan(rank_by_tfidf(scores.tag_word_tfidf, 10))


def test_vocabulary_join_is_broadcast_under_the_cap(scored):
    _, scores = scored
    assert "BroadcastHashJoin" in _plan(scores.stats)


def test_both_rankings_share_one_shuffle_on_tag(scored):
    _, scores = scored
    plan = _plan(rank_both(scores.stats))
    assert plan.count("Exchange hashpartitioning(tag") == 1


def test_similarity_pairs_come_from_bucket_partials(spark):
    """Tag pairs are summed from per-bucket partials, never from a join on word."""
    from tagsift.operators.pairs import tag_similarity

    rows = [("a", "w", 1.0), ("b", "w", 2.0), ("b", "v", 1.0), ("c", "v", 3.0)]
    df = spark.createDataFrame(rows, "tag string, word string, total_tfidf double")
    plan = _plan(tag_similarity(df, buckets=2))
    assert "FlatMapGroupsInPandas" in plan
    assert "partial_sum" in plan
    assert "Exchange hashpartitioning(word" not in plan
