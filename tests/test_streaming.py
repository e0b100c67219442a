"""Streams stopped and restarted mid-way end equal to the batch jobs."""

import pytest
from pyspark.sql import functions as F

from data_folder import data_root
from tagsift.operators.articles import prepare_articles, tagged_rows
from tagsift.operators.scoring import raw_tag_word_stats
from tagsift.operators.tags import tag_distribution
from tagsift.sources.tables import read_articles, read_stop_words
from tagsift.streaming import jobs

PARTS = 6


def _write_parts(df, order_col, path, start, stop):
    from pyspark.sql import Window

    staged = df.withColumn("_tie", F.monotonically_increasing_id())
    staged = staged.withColumn("_part", F.ntile(PARTS).over(Window.orderBy(order_col, "_tie")))
    for p in range(start, stop):
        staged.where(F.col("_part") == p + 1).drop("_part", "_tie").coalesce(1).write.parquet(f"{path}/part{p:02d}")


def _run_in_two_halves(spark, df, order_col, scratch, start):
    src = f"{scratch}/src"
    out = f"{scratch}/out"
    _write_parts(df, order_col, src, 0, PARTS // 2)
    start(spark, f"{src}/*", out).awaitTermination()
    _write_parts(df, order_col, src, PARTS // 2, PARTS)
    start(spark, f"{src}/*", out).awaitTermination()
    return out


@pytest.fixture(scope="module")
def odd(spark):
    d = f"{data_root()}/odd"
    return read_articles(spark, d).cache(), read_stop_words(spark, d)


def test_tag_distribution_survives_restart(spark, scratch, odd):
    arts, _ = odd
    out = _run_in_two_halves(spark, arts, "fetched_at", scratch, jobs.start_tag_distribution)
    got = {r.tag: r["count"] for r in jobs.read_tag_distribution(spark, out).collect()}
    want = {r.tag: r["count"] for r in tag_distribution(tagged_rows(prepare_articles(arts))).collect()}
    assert got == want


def test_tag_word_counts_survive_restart(spark, scratch, odd):
    arts, stops = odd
    out = _run_in_two_halves(
        spark, arts, "fetched_at", scratch, lambda s, src, o: jobs.start_tag_word_counts(s, src, stops, o)
    )
    got = {(r.tag, r.word): (r.total_count, r.n_rows) for r in jobs.read_tag_word_counts(spark, out).collect()}
    raw = raw_tag_word_stats(prepare_articles(arts), stops).where(F.col("word").isNotNull())
    assert got == {(r.tag, r.word): (r.total_count, r.n_rows) for r in raw.collect()}


def test_daily_counts_and_late_rows(spark, scratch, odd):
    arts, _ = odd
    out = _run_in_two_halves(spark, arts, "fetched_at", scratch, jobs.start_daily_tag_counts)
    got = {(r.day, r.tag): r.tagged_rows for r in jobs.read_daily_tag_counts(spark, out).collect()}
    rows = prepare_articles(arts, keep=["published", "fetched_at"]).collect()
    want = {}
    late = 0
    for r in rows:
        ok = r.published is not None and (r.fetched_at - r.published).total_seconds() <= 7 * 86400
        if not ok:
            late += 1
            continue
        for t in r.tags:
            key = (r.published.date(), None if t is None else t.lower())
            want[key] = want.get(key, 0) + 1
    assert got == want
    assert jobs.read_late_rows(spark, out).first().late_rows == late


def test_first_seen_with_late_rows(spark, scratch, odd):
    arts, _ = odd
    out = _run_in_two_halves(spark, arts, "fetched_at", scratch, jobs.start_tag_first_seen)
    got = {r.tag: (r.first_published, r.first_article_id, r.tagged_rows) for r in jobs.read_tag_first_seen(spark, out).collect()}
    want = {}
    for r in prepare_articles(arts, keep=["published"]).collect():
        if r.published is None:
            continue
        for t in r.tags:
            if t is None:
                continue
            k = t.lower()
            first, aid, n = want.get(k, (None, None, 0))
            if first is None or (r.published, r.article_id) < (first, aid):
                first, aid = r.published, r.article_id
            want[k] = (first, aid, n + 1)
    assert got == want
