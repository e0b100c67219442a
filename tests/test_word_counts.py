from collections import Counter

import pyarrow as pa
from pyspark.sql import functions as F

from tagsift.functions.word_counts import count_words, tag_word_summer
from tagsift.operators.articles import with_terms, with_tokens

# Made up for the test: every kind of space, apostrophe and letter that cleaning treats in its own way.
TEXTS = ["", " ", "\t\n", " a b", "a  b ", "Don’t don't THE the", "İx Kelvin café a b", "… a", "12 34", "…", None, "' ''"]


def test_counts_are_those_of_the_tokens(spark):
    texts = spark.createDataFrame([(i, t) for i, t in enumerate(TEXTS)], "id int, text string").where("text is not null")
    expected = with_terms(with_tokens(texts, ["The", "b"])).select("id", F.array_sort("terms").alias("terms"))
    counted = texts.select("id", F.array_sort(count_words(F.col("text"), ["The", "b"])).alias("terms"))
    assert sorted(counted.collect()) == sorted(expected.collect())


def test_a_task_adds_its_articles_up_before_rows_are_moved():
    rows = {"tags": [["x", "x", None], ["x"], [], None], "text": [b"one two one", b"one", b"one", b"one"], "year": [1, 1, 1, 1]}
    batches = tag_word_summer(["two"])(iter([pa.RecordBatch.from_pydict(rows)]))
    found = Counter(tuple(row.values()) for batch in batches for row in batch.to_pylist())
    assert found == Counter([("x", 1, None, 0, 3), ("x", 1, "one", 5, 3), (None, 1, None, 0, 1), (None, 1, "one", 2, 1)])
