"""Monthly tag trends and smoothed word lift against plain-Python statements."""

import datetime as dt
from collections import Counter

import pytest
from brute import parse
from data_folder import data_root

from tagsift.operators import analysis, tags
from tagsift.operators.articles import prepare_articles
from tagsift.operators.scoring import score_tags
from tagsift.sources.tables import read_articles, read_stop_words


def brute_trend(rows):
    counts = Counter()
    for text, raw, published in rows:
        if text is None or raw is None or published is None:
            continue
        for tag in parse(raw)[0]:
            key = tag.lower() if tag is not None else None
            counts[(key, dt.date(published.year, published.month, 1))] += 1
    out = {}
    for (tag, month), n in counts.items():
        prev_month = dt.date(month.year - (month.month == 1), (month.month - 2) % 12 + 1, 1)
        prev = counts.get((tag, prev_month), 0)
        out[(tag, month)] = (n, prev, n - prev)
    return out


def spark_trend(df):
    return {
        (r.tag, r.month): (r.tagged_rows, r.previous_rows, r.change)
        for r in tags.tag_trend_by_month(prepare_articles(df, keep=["published"])).collect()
    }


def test_trend_on_built_rows(spark):
    # Made-up rows: a month gap, a year boundary, a null time, a null element,
    # spellings that fold together, and a copy of a row.
    ts = dt.datetime
    rows = [
        (1, "x", "['AI', 'Data']", ts(2020, 1, 5)),
        (2, "x", "['ai']", ts(2020, 1, 31, 23, 59)),
        (3, "x", "['AI']", ts(2020, 3, 1)),
        (4, "x", "['Data', None]", ts(2019, 12, 31, 23)),
        (5, "x", "['Data', None]", ts(2020, 1, 1)),
        (6, "x", "['AI']", None),
        (7, None, "['AI']", ts(2020, 1, 2)),
        (5, "x", "['Data', None]", ts(2020, 1, 1)),
    ]
    df = spark.createDataFrame(rows, "article_id long, text string, tags string, published timestamp")
    got = spark_trend(df)
    assert got == brute_trend([(t, raw, p) for _, t, raw, p in rows])
    assert got[("ai", dt.date(2020, 3, 1))] == (1, 0, 1)
    assert got[("data", dt.date(2020, 1, 1))] == (3, 1, 2)
    assert got[(None, dt.date(2020, 1, 1))] == (2, 1, 1)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_trend_on_tables(spark, folder):
    arts = read_articles(spark, f"{data_root()}/{folder}")
    rows = [(r.text, r.tags, r.published) for r in arts.select("text", "tags", "published").collect()]
    assert spark_trend(arts) == brute_trend(rows)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_lift_matches_its_formula(spark, folder):
    d = f"{data_root()}/{folder}"
    stats = score_tags(prepare_articles(read_articles(spark, d)), read_stop_words(spark, d)).stats
    rows = [(r.tag, r.word, r.total_count) for r in stats.select("tag", "word", "total_count").collect()]
    per_tag, per_word = Counter(), Counter()
    for tag, word, n in rows:
        per_tag[tag] += n
        per_word[word] += n
    c, v = sum(per_word.values()), len(per_word)
    want = {
        (tag, word): ((n + 1) / (per_tag[tag] + v)) / ((per_word[word] + 1) / (c + v))
        for tag, word, n in rows
    }
    got = analysis.tag_word_lift(stats).collect()
    assert len(got) == len(want)
    by_tag = {}
    for r in got:
        assert r.lift == pytest.approx(want[(r.tag, r.word)], rel=1e-12)
        by_tag.setdefault(r.tag, []).append(r)
    for tag, rs in by_tag.items():
        order = sorted(rs, key=lambda r: (-round(want[(tag, r.word)], 9), r.word))
        assert [r.rank for r in order] == list(range(1, len(rs) + 1))


def brute_author_profile(rows):
    counts, per_tag, per_author = Counter(), Counter(), Counter()
    for text, raw, authors_raw in rows:
        if text is None or raw is None:
            continue
        authors = parse(authors_raw)[0] if authors_raw is not None else None
        if not authors:
            authors = [None]
        for tag in parse(raw)[0]:
            key = tag.lower() if tag is not None else None
            per_tag[key] += 1
            for a in authors:
                counts[(a, key)] += 1
                per_author[a] += 1
    return {
        (a, t): (n, per_author[a], per_tag[t], n / per_tag[t]) for (a, t), n in counts.items()
    }


def spark_author_profile(df):
    prepared = prepare_articles(df, keep=["authors"])
    return {
        (r.author, r.tag): (r.tagged_rows, r.author_rows, r.tag_rows, r.share_of_tag)
        for r in tags.author_tag_profile(prepared).collect()
    }


def test_author_profile_on_built_rows(spark):
    # Made-up rows: co-authors, a null, an empty and a broken authors literal,
    # a null tag element, and a copy of a row.
    rows = [
        (1, "x", "['AI', 'Data']", "['Ab Cd', 'Ef Gh']"),
        (2, "x", "['ai']", "['Ab Cd']"),
        (3, "x", "['Data', None]", None),
        (4, "x", "['Data']", "[]"),
        (5, "x", "['AI']", "['Ab Cd'"),
        (6, None, "['AI']", "['Ab Cd']"),
        (2, "x", "['ai']", "['Ab Cd']"),
    ]
    df = spark.createDataFrame(rows, "article_id long, text string, tags string, authors string")
    got = spark_author_profile(df)
    assert got == brute_author_profile([(t, raw, a) for _, t, raw, a in rows])
    assert got[("Ab Cd", "ai")] == (3, 4, 4, 0.75)
    assert got[(None, "data")] == (2, 4, 3, 2 / 3)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_author_profile_on_tables(spark, folder):
    arts = read_articles(spark, f"{data_root()}/{folder}")
    rows = [(r.text, r.tags, r.authors) for r in arts.select("text", "tags", "authors").collect()]
    got = spark_author_profile(arts)
    want = brute_author_profile(rows)
    assert set(got) == set(want)
    for key, (n, an, tn, share) in want.items():
        assert got[key][:3] == (n, an, tn)
        assert got[key][3] == pytest.approx(share, rel=1e-15)
