"""Phrases, yearly gains, ranking changes and agreed spellings against plain-Python statements."""

import math
from collections import Counter, defaultdict

import pytest
from brute import parse, tokens
from data_folder import data_root

from tagsift.operators.articles import prepare_articles, tagged_rows
from tagsift.operators.movement import ranking_changes, rising_words, stats_around_changes
from tagsift.operators.tags import tag_spellings, unify_tags
from tagsift.sources.tables import  read_articles, read_stop_words


def kept_rows(articles):
    rows = articles.select("text", "tags", "published").collect()
    return [(r.text, parse(r.tags)[0], r.published) for r in rows if r.text is not None and r.tags is not None]


def lower(tag):
    return None if tag is None else tag.lower()


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def articles(spark, request):
    return read_articles(spark, f"{data_root()}/{request.param}"), read_stop_words(spark, f"{data_root()}/{request.param}")


def test_rising_words(articles):
    table, stop_words = articles
    stops = {r.word for r in stop_words.collect() if r.word is not None}
    counts = defaultdict(Counter)
    for text, tags, published in kept_rows(table):
        if published is not None:
            for tag in tags:
                counts[lower(tag), published.year].update(tokens(text, stops))
    want = {}
    for (tag, year), now in counts.items():
        before = counts.get((tag, year - 1), Counter())
        if not now or not before:
            continue
        n, b = sum(now.values()), sum(before.values())
        gains = [(-round(now[w] / n - before[w] / b, 9), w) for w in now]
        for rank, (_, w) in enumerate(sorted(g for g in gains if g[0] < 0)[:10], 1):
            want[tag, year, rank] = (w, now[w], before[w])
    got = rising_words(prepare_articles(table, keep=["published"]), stop_words).collect()
    assert {(r.tag, r.year, r.rank): (r.word, r.total_count, r.previous_count) for r in got} == want


def test_agreed_spellings(spark):
    # Made-up tag lists: blanks, a no-break space, other cases, null and blank tags, repeated rows.
    rows = [
        (1, ["Remote Work", "AI"]), (2, [" Remote Work", "AI", "REMOTE\xa0WORK"]), (2, [" Remote Work", "AI", "REMOTE\xa0WORK"]),
        (3, [None, " \t", "ai", "b", "B"]), (4, []), (5, [None]),
    ]
    prepared = spark.createDataFrame([(i, "", t) for i, t in rows], "article_id long, text string, tags array<string>")
    once = unify_tags(prepared, tag_spellings(tagged_rows(prepared)))
    both = ["Remote Work", "AI"]
    want = [(1, both), (2, both), (2, both), (3, ["AI", "B"]), (4, []), (5, [])]
    assert sorted((r.article_id, r.tags) for r in once.collect()) == want
    again = unify_tags(once, tag_spellings(tagged_rows(once)))
    assert sorted((r.article_id, r.tags) for r in again.collect()) == want


def test_ranking_changes(spark):
    schema = "tag string, word string, count_rank int, tfidf_rank int"
    before = spark.createDataFrame([("a", "same", 1, 1), ("a", "up", 12, None), (None, "gone", 2, 11), ("a", "low", 20, 20)], schema)
    after = spark.createDataFrame([("a", "same", 1, 2), ("a", "up", 3, None), ("a", "low", 21, 22), (None, "new", 2, 2)], schema)
    got = {tuple(r) for r in ranking_changes(before, after).collect()}
    assert got == {
        ("tfidf", "a", "same", 1, 2, "moved"), ("count", "a", "up", 12, 3, "entered"), ("count", None, "gone", 2, None, "left"),
        ("count", None, "new", None, 2, "entered"), ("tfidf", None, "new", None, 2, "entered"),
    }
    assert ranking_changes(before, before).count() == 0
