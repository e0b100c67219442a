"""Bursts of tags in the article stream against a plain-Python count, with restarts."""

from collections import Counter
from datetime import UTC, date, datetime, timedelta
from functools import partial

import pytest
from brute import parse
from data_folder import data_root
from pyspark.sql import functions as F
from test_streaming import PARTS, _run_in_two_halves, _write_parts

from tagsift.plans.streams import stream_tag_bursts_query
from tagsift.sources.tables import ARTICLES_SCHEMA, read_articles
from tagsift.streaming import bursts


def expected_bursts(articles):
    rows = articles.select("article_id", F.unix_micros("fetched_at").alias("at"), F.col("text").isNotNull().alias("has_text"), "tags")
    counts, weeks = Counter(), set()
    for r in {r.article_id: r for r in rows.collect()}.values():
        day = datetime.fromtimestamp(r.at // 1_000_000, UTC).date()
        week = day - timedelta(days=day.weekday())
        weeks.add(week)
        if r.has_text and r.tags is not None:
            counts.update((week, t) for t in {t.lower() for t in parse(r.tags)[0] if t is not None})
    found = set()
    for (week, tag), n in counts.items():
        before = sum(counts[week - timedelta(weeks=i), tag] for i in range(1, 5))
        if n >= 5 and 4 * n >= 3 * before and week >= min(weeks) + timedelta(weeks=4):
            found.add((week, tag, n, before))
    return found


@pytest.fixture(scope="module")
def articles(spark):
    """Made-up articles: one tag at a steady pace, one that bursts twice, the second time in the last week; with copies."""
    rows = []
    for week in range(12):
        start = datetime(2021, 3, 1, tzinfo=UTC) + timedelta(weeks=week)
        steady, rare = 6, {0: 9, 6: 7, 7: 2, 11: 8}.get(week, 0)
        for i in range(steady + rare):
            tag = "['Steady', 'steady', None]" if i < steady else "['Rare']"
            rows.append((100 * week + i, None, "words", "", None, tag, None, start + timedelta(hours=11 * i)))
        rows.append((100 * week + 99, None, None, "", None, "['Rare']", None, start))
    return spark.createDataFrame(rows + rows[::5], ARTICLES_SCHEMA)


@pytest.mark.parametrize("files_per_batch", [1, 100])
def test_same_bursts_after_a_restart(spark, scratch, articles, files_per_batch):
    start = partial(bursts.start_tag_bursts, files_per_batch=files_per_batch)
    out = _run_in_two_halves(spark, articles, "fetched_at", scratch, start)
    expected = expected_bursts(articles)
    assert (date(2021, 4, 12), "rare", 7, 0) in expected and (date(2021, 5, 17), "rare", 8, 2) in expected
    found = [tuple(r) for r in bursts.read_tag_bursts(spark, out, ended=True).collect()]
    assert len(found) == len(set(found)) and set(found) == expected
    # The last week is still open.
    assert {tuple(r) for r in bursts.read_tag_bursts(spark, out).collect()} == {b for b in expected if b[0] < date(2021, 5, 17)}


def test_bursts_are_reported_before_the_stream_ends(spark, scratch, articles):
    _write_parts(articles, "fetched_at", f"{scratch}/src", 0, PARTS - 1)
    bursts.start_tag_bursts(spark, f"{scratch}/src/*", f"{scratch}/out").awaitTermination()
    assert (date(2021, 4, 12), "rare", 7, 0) in {tuple(r) for r in bursts.read_tag_bursts(spark, f"{scratch}/out").collect()}


@pytest.mark.parametrize("folder", ["odd", "sf0.1"])
def test_bursts_of_a_stored_table(spark, folder):
    folder = f"{data_root()}/{folder}"
    found = [tuple(r) for r in stream_tag_bursts_query(spark, folder).collect()]
    assert len(found) == len(set(found)) and set(found) == expected_bursts(read_articles(spark, folder))
