"""The written tables and the per-tag analyses, against a plain-Python statement of the scores."""

from collections import Counter, defaultdict

import pytest

from brute import score, tokens
from data_folder import data_root
from tagsift.operators import analysis
from tagsift.operators.articles import prepare_articles
from tagsift.operators.ranking import rank_by_count
from tagsift.operators.scoring import doc_tfidf, score_tags
from tagsift.plans.queries import SUBSET_ROWS, subset_articles_query
from tagsift.sources import csv
from tagsift.sources.tables import ARTICLES_SCHEMA, read_articles
from tagsift.sources.workspace import work_path


@pytest.fixture(scope="module")
def articles(spark):
    return read_articles(spark, f"{data_root()}/odd")


@pytest.fixture(scope="module")
def case(spark, articles):
    """Prepared articles, their scores, and the same scores in plain Python."""
    stops = ["the", "of", "and"]
    rows = [tuple(r) for r in articles.select("article_id", "text", "tags").collect()]
    prepared = prepare_articles(articles)
    return prepared, score_tags(prepared, stops), score(rows, stops), stops


def test_written_subset_is_the_first_rows(spark):
    folder = f"{data_root()}/sf0.1"
    subset_articles_query(spark, folder)
    written = csv.read_csv(spark, work_path(spark, "subsets", "first_articles"), ARTICLES_SCHEMA).collect()
    rows = read_articles(spark, folder).collect()
    assert sorted(r.article_id for r in written) == sorted(r.article_id for r in rows)[:SUBSET_ROWS]
    assert set(written) <= set(rows)


def test_scores_of_single_articles(case):
    prepared, scores, want, stops = case
    expected = Counter()
    for article, text, tags in want["prepared"]:
        for word, tf in Counter(tokens(text, stops)).items():
            if want["idf"].get(word, 0) > 0:  # words of untagged articles have no score
                expected.update((article, t and t.lower(), word, tf) for t in tags)
    scored = doc_tfidf(prepared, stops, scores)
    rows = scored.collect()
    assert Counter((r.article_id, r.tag, r.word, r.tf) for r in rows) == expected
    assert all(r.tfidf == pytest.approx(r.tf * want["idf"][r.word]) for r in rows)

    by_tag = defaultdict(list)
    for article, tag, word, tf in expected.elements():
        by_tag[tag].append((-round(tf * want["idf"][word], 6), word, article))
    best = {(tag, n, article, word) for tag, found in by_tag.items() for n, (_, word, article) in enumerate(sorted(found)[:3], 1)}
    assert {(r.tag, r["rank"], r.article_id, r.word) for r in analysis.top_doc_words(scored).collect()} == best


def test_analyses_of_the_rankings(case):
    _, scores, want, _ = case
    ranked = analysis.rank_both(scores.stats)
    paired = {(r.tag, r.word): r for r in analysis.count_vs_tfidf(ranked).collect()}
    assert paired.keys() == want["tfidf"].keys()
    for key, r in paired.items():
        assert (r.total_count, r.count_rank, r.tfidf_rank) == (want["stats"][key][0], want["count_rank"][key], want["tfidf_rank"][key])
        assert r.total_tfidf == pytest.approx(want["tfidf"][key])

    tag = max((t for t in want["distribution"] if t), key=want["distribution"].get)
    part = {r.word: (r.total_count, r.count_rank, r.tfidf_rank) for r in analysis.tag_slice(ranked, tag).collect()}
    assert part == {w: (n, want["count_rank"][t, w], want["tfidf_rank"].get((t, w))) for (t, w), (n, _) in want["stats"].items() if t == tag}

    weights = defaultdict(dict)
    for (t, w), n in want["count_rank"].items():
        if n <= 10:
            weights[t][w] = want["stats"][t, w][0]
    top = rank_by_count(scores.stats, 10)
    assert {r.tag: r.weights for r in analysis.word_weights(top, "total_count").collect()} == weights
