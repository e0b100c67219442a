"""A corpus small enough to work by hand: every count, score and rank checked."""

import math

import pytest

from tagsift.operators.analysis import rank_both
from tagsift.operators.articles import prepare_articles, tagged_rows
from tagsift.operators.scoring import score_tags
from tagsift.operators.tags import tag_distribution

GOLDEN = [
    (1, "Spark makes data fast. Data wins!", "['Data Science', 'AI']"),
    (2, "The model doesn’t need more data", "['AI']"),
    (3, "2024 well-being: café data, sleep & sleep", "['Mental Health', 'ai']"),
    (4, 'Data, "spark"\nspark spark', "['Data Science']"),
    (5, None, "['AI']"),
    (6, "orphan text", None),
    (7, "untagged text", "[]"),
    (8, "broken tags", "['AI'"),
]
STOPS = ["the", "doesn't", "more"]

# tag, word, total_count, count rank, n_rows, df, total_tfidf (None: idf 0), tfidf rank
EXPECTED = [
    ("ai", "data", 4, 1, 3, 6, None, None),
    ("ai", "sleep", 2, 2, 1, 2, 1.694596, 1),
    ("ai", "", 1, 3, 1, 2, 0.847298, 4),
    ("ai", "caf", 1, 4, 1, 2, 0.847298, 5),
    ("ai", "fast", 1, 5, 1, 2, 0.847298, 6),
    ("ai", "makes", 1, 6, 1, 2, 0.847298, 7),
    ("ai", "model", 1, 7, 1, 1, 1.252763, 2),
    ("ai", "need", 1, 8, 1, 1, 1.252763, 3),
    ("ai", "spark", 1, 9, 1, 3, 0.559616, 10),
    ("ai", "wellbeing", 1, 10, 1, 2, 0.847298, 8),
    ("ai", "wins", 1, 11, 1, 2, 0.847298, 9),
    ("data science", "spark", 4, 1, 2, 3, 1.119232, 1),
    ("data science", "data", 3, 2, 2, 6, None, None),
    ("data science", "fast", 1, 3, 1, 2, 0.847298, 2),
    ("data science", "makes", 1, 4, 1, 2, 0.847298, 3),
    ("data science", "wins", 1, 5, 1, 2, 0.847298, 4),
    ("mental health", "sleep", 2, 1, 1, 2, 1.694596, 1),
    ("mental health", "", 1, 2, 1, 2, 0.847298, 2),
    ("mental health", "caf", 1, 3, 1, 2, 0.847298, 3),
    ("mental health", "data", 1, 4, 1, 6, None, None),
    ("mental health", "wellbeing", 1, 5, 1, 2, 0.847298, 4),
]


@pytest.fixture(scope="module")
def golden(spark):
    df = spark.createDataFrame(GOLDEN, "article_id long, text string, tags string")
    prepared = prepare_articles(df)
    return prepared, score_tags(prepared, STOPS)


def test_documents_and_distribution(golden):
    prepared, scores = golden
    assert scores.n_docs == 6
    dist = {r.tag: r["count"] for r in tag_distribution(tagged_rows(prepared)).collect()}
    assert dist == {"AI": 2, "Data Science": 2, "Mental Health": 1, "ai": 1}


def test_every_score_and_rank(golden):
    _, scores = golden
    got = {(r.tag, r.word): r for r in rank_both(scores.stats).collect()}
    assert set(got) == {(t, w) for t, w, *_ in EXPECTED}
    stats = {(r.tag, r.word): r for r in scores.stats.collect()}
    for tag, word, total, crank, nrows, df, tfidf, trank in EXPECTED:
        r = got[(tag, word)]
        assert (r.total_count, r.count_rank, r.tfidf_rank) == (total, crank, trank)
        assert (stats[(tag, word)].n_rows, stats[(tag, word)].df) == (nrows, df)
        if tfidf is None:
            assert r.total_tfidf is None
        else:
            assert round(r.total_tfidf, 6) == tfidf


def test_spark_score_formula(golden):
    _, scores = golden
    spark_row = [r for r in scores.tag_word_tfidf.collect() if (r.tag, r.word) == ("data science", "spark")]
    assert spark_row[0].total_tfidf == pytest.approx((1 + 3) / 2 * math.log(7 / 4))
