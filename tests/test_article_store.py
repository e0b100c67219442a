from tagsift.sources.tables import ARTICLES_SCHEMA, CHANGES_SCHEMA
from tagsift.streaming.article_store import ArticleStore


def test_copies_meet_in_their_bucket_without_a_second_move(spark, scratch):
    articles = spark.createDataFrame([(1, "t", "a", None, None, "[]", None, None)] * 3, ARTICLES_SCHEMA)
    store = ArticleStore(spark, scratch + "/articles")
    once = store._dealt(articles, 4).dropDuplicates(["bucket", "article_id"])
    assert once._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 1
    assert once.count() == 1


def test_a_change_replaces_the_row_of_its_article_only(spark, scratch):
    rows = [(i, "t", "old", None, None, "[]", None, None) for i in (1, 1, 2, None)]
    store = ArticleStore(spark, scratch + "/articles")
    store.create(spark.createDataFrame(rows, ARTICLES_SCHEMA), buckets=2)
    at = spark.sql("select timestamp'2024-01-01'").first()[0]
    store.merge(spark.createDataFrame([(7, 1, "upsert", at, at, "t", "new", "[]")], CHANGES_SCHEMA), 0)
    assert {(r.article_id, r.text) for r in store.rows().collect()} == {(1, "new"), (2, "old"), (None, "old")}
    assert store.rows().count() == 3
