"""The Spark scores equal a plain-Python statement of them on whole tables."""

import pytest
from pyspark.sql import functions as F

from brute import parse, score, tokens
from data_folder import data_root
from tagsift.operators.analysis import rank_both
from tagsift.operators.articles import prepare_articles, tagged_rows, term_counts, tokenize_articles
from tagsift.operators.ranking import rank_by_count, rank_by_tfidf
from tagsift.operators.scoring import score_tags
from tagsift.operators.tags import tag_distribution
from tagsift.sources.tables import read_articles, read_stop_words


def _inputs(spark, folder):
    d = f"{data_root()}/{folder}"
    arts = read_articles(spark, d)
    stops = [r.word for r in read_stop_words(spark, d).collect()]
    rows = [(r.article_id, r.text, r.tags) for r in arts.select("article_id", "text", "tags").collect()]
    return arts, stops, rows


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def case(request, spark):
    arts, stops, rows = _inputs(spark, request.param)
    prepared = prepare_articles(arts)
    scores = score_tags(prepared, read_stop_words(spark, f"{data_root()}/{request.param}"))
    return arts, stops, rows, prepared, scores, score(rows, stops)


def test_parse_matches_python_literals(case):
    _, _, rows, prepared, _, _ = case
    got = sorted((r.article_id, tuple(r.tags)) for r in prepared.collect())
    want = sorted(
        (aid, tuple(parse(raw)[0])) for aid, text, raw in rows if text is not None and raw is not None
    )
    assert got == want


def test_tokens(case, spark):
    arts, stops, rows, prepared, _, _ = case
    got = sorted((r.article_id, tuple(r.tokens)) for r in tokenize_articles(prepared, stops).collect())
    want = sorted(
        (aid, tuple(tokens(text, stops)))
        for aid, text, raw in rows
        if text is not None and raw is not None
    )
    assert got == want


def test_term_counts_once_per_article(case):
    _, stops, rows, prepared, _, _ = case
    got = {(r.article_id, r.word): r.tf for r in term_counts(prepared, stops).collect()}
    from collections import Counter

    want = {}
    for aid, text, raw in rows:
        if text is None or raw is None:
            continue
        for w, c in Counter(tokens(text, stops)).items():
            want[(aid, w)] = c
    assert got == want


def test_tagged_rows_and_distribution(case):
    _, _, _, prepared, _, ref = case
    tagged = tagged_rows(prepared)
    assert tagged.count() == ref["n_docs"]
    dist = {r.tag: r["count"] for r in tag_distribution(tagged).collect()}
    assert dist == dict(ref["distribution"])


def test_n_docs_vocabulary_idf(case):
    _, _, _, _, scores, ref = case
    assert scores.n_docs == ref["n_docs"]
    vocab = {r.word: (r.word_index, r.corpus_count) for r in scores.vocabulary.collect()}
    assert vocab == ref["vocabulary"]
    idf = {r.word: (r.df, r.n_docs, r.idf) for r in scores.inverse_doc_freq.collect()}
    for w, (df, n, v) in idf.items():
        assert df == ref["df"][w] and n == ref["n_docs"]
        assert v == pytest.approx(ref["idf"][w], rel=1e-12, abs=1e-12)


def test_stats_and_rankings(case):
    _, _, _, _, scores, ref = case
    stats = {(r.tag, r.word): (r.total_count, r.n_rows) for r in scores.tag_word_stats.collect()}
    assert stats == ref["stats"]
    count_rank = {(r.tag, r.word): r["rank"] for r in rank_by_count(scores.stats).collect()}
    assert count_rank == ref["count_rank"]
    tfidf = rank_by_tfidf(scores.tag_word_tfidf).collect()
    assert {(r.tag, r.word): r["rank"] for r in tfidf} == ref["tfidf_rank"]
    for r in tfidf:
        assert r.total_tfidf == pytest.approx(ref["tfidf"][(r.tag, r.word)], rel=1e-12)


def test_rank_both_agrees_with_separate_rankings(case):
    _, _, _, _, scores, ref = case
    both = rank_both(scores.stats).collect()
    assert len(both) == len(ref["stats"])
    for r in both:
        k = (r.tag, r.word)
        assert r.count_rank == ref["count_rank"][k]
        assert r.tfidf_rank == ref["tfidf_rank"].get(k)


def test_top_k_is_prefix_of_full_ranking(case):
    _, _, _, _, scores, ref = case
    top3 = {(r.tag, r.word): r["rank"] for r in rank_by_count(scores.stats, 3).collect()}
    assert top3 == {k: v for k, v in ref["count_rank"].items() if v <= 3}
    top10 = {(r.tag, r.word): r["rank"] for r in rank_by_tfidf(scores.tag_word_tfidf, 10).collect()}
    assert top10 == {k: v for k, v in ref["tfidf_rank"].items() if v <= 10}
