"""CSV round trips and the change feed, against plain-Python statements."""

import datetime as dt

import pytest
from pyspark.sql import types as T

from data_folder import data_root
from tagsift.sources.csv import COUNT_RANKING_SCHEMA, read_articles_csv, read_csv, write_csv
from tagsift.sources.tables import read_articles


def test_csv_round_trip_edge_values(spark, scratch):
    # made-up values for the test: quotes, newlines, blanks, a trailing backslash
    values = ['a,b "c"\nd', "end\\", "  padded  ", "NA", None, "", "null", "nan"]
    schema = T.StructType([T.StructField("id", T.IntegerType()), T.StructField("value", T.StringType())])
    df = spark.createDataFrame(list(enumerate(values)), schema)
    write_csv(df, f"{scratch}/t")
    back = {r.id: r.value for r in read_csv(spark, f"{scratch}/t", schema).collect()}
    assert back == dict(enumerate(values))


def test_ranking_round_trip_keeps_empty_word_and_null_tag(spark, scratch):
    rows = [(None, "", 3, 1), (" x y", "null", 2, 2), ("t", "na", 1, 1)]
    df = spark.createDataFrame(rows, COUNT_RANKING_SCHEMA)
    write_csv(df, f"{scratch}/r")
    assert sorted(read_csv(spark, f"{scratch}/r", COUNT_RANKING_SCHEMA).collect(), key=str) == sorted(
        df.collect(), key=str
    )


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_articles_csv_round_trip(spark, scratch, folder):
    arts = read_articles(spark, f"{data_root()}/{folder}")
    write_csv(arts, f"{scratch}/a")
    back, bad = read_articles_csv(spark, f"{scratch}/a")
    assert bad == 0
    assert sorted(back.collect(), key=str) == sorted(arts.collect(), key=str)


def _brute_merge(articles, events):
    base = {}
    for r in articles:
        base.setdefault(r.article_id, r.asDict())
    win = {}
    for e in events:
        k = (e.changed_at, e.change_id)
        if e.article_id not in win or k > win[e.article_id][0]:
            win[e.article_id] = (k, e)
    out = {}
    for aid in set(base) | set(win):
        if aid in win:
            (_, e) = win[aid]
            if e.op == "delete":
                continue
            row = dict(base.get(aid) or {c: None for c in ["url", "authors", "published", "fetched_at"]})
            row.update(article_id=aid, title=e.title, text=e.text, tags=e.tags, change_id=e.change_id, updated_at=e.changed_at)
        else:
            row = dict(base[aid], change_id=None, updated_at=None)
        out[aid] = row
    return out


def test_files_of_one_export_with_columns_in_different_orders(spark, scratch):
    rows = spark.createDataFrame([(i, f"text, {i}\nnext", "['a']") for i in range(4)], "article_id long, text string, tags string")
    folder = f"{scratch}/two orders"
    write_csv(rows.where("article_id < 2").coalesce(1), f"{folder}/one")
    write_csv(rows.where("article_id >= 2").select("tags", "article_id", "text").coalesce(1), f"{folder}/two")
    back, bad = read_articles_csv(spark, f"{folder}/*")
    assert bad == 0 and sorted(back.select("article_id", "text", "tags").collect()) == sorted(rows.collect())
