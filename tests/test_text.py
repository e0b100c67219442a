"""Text cleaning and tokenising, one case per rule."""

import pytest
from pyspark.sql import functions as F

from tagsift.functions.text import (
    APOSTROPHE_VARIANTS,
    clean_text,
    collapse_whitespace,
    fold_text,
    normalize_apostrophes,
    strip_non_letters,
)
from tagsift.operators.articles import with_tokens

CASES = [
    ("Hello, World!", "hello world", ["hello", "world"]),
    ("well-being", "wellbeing", ["wellbeing"]),
    ("end.Start", "endstart", ["endstart"]),
    ("café über", "caf ber", ["caf", "ber"]),
    ("Don’t stop", "don't stop", ["stop"]),
    ("'the' cats' toy", "'the' cats' toy", ["'the'", "cats'", "toy"]),
    ("2024 plans", " plans", ["", "plans"]),
    ("plans 2024", "plans ", ["plans"]),
    ("123", "", [""]),
    ("1 2", " ", []),
    ("x\ty\nz", "x y z", ["x", "y", "z"]),
    ("C++ and C#", "c and c", ["c", "c"]),
    ("https://x.io/a1", "httpsxioa", ["httpsxioa"]),
    ("a b", "ab", ["ab"]),
    ("x\x0by\x0cz\r\nw", "x y z w", ["x", "y", "z", "w"]),
    ("\u0130stanbul \u212aelvin", "istanbul kelvin", ["istanbul", "kelvin"]),
    ("ÀÉÎ ÕÜ \u0131\u017f", " ", []),
]


@pytest.mark.parametrize("text,cleaned,words", CASES)
def test_clean_and_tokenize(spark, text, cleaned, words):
    df = spark.createDataFrame([(text,)], "text string")
    row = with_tokens(df.withColumn("cleaned", clean_text(F.col("text"))), ["the", "and", "don't"]).first()
    assert row.cleaned == cleaned
    assert row.tokens == words


@pytest.mark.parametrize("mark", list(APOSTROPHE_VARIANTS))
def test_each_apostrophe_variant(spark, mark):
    df = spark.createDataFrame([(f"it{mark}s",)], "text string")
    assert df.select(clean_text(F.col("text")).alias("c")).first().c == "it's"


def test_stop_words_ignore_case_but_are_not_cleaned(spark):
    df = spark.createDataFrame([("The don't DON'T x",)], "text string")
    # a curly apostrophe or blanks in the list match nothing
    row = with_tokens(df, ["THE", "don’t", "  "]).first()
    assert row.tokens == ["don't", "don't", "x"]


def test_clean_text_equals_its_steps_in_order(spark):
    """The reordered cleaning gives what lower-case, map, strip, collapse give."""
    from data_folder import data_root

    from tagsift.sources.tables import read_articles

    steps = collapse_whitespace(strip_non_letters(normalize_apostrophes(fold_text(F.col("text")))))
    texts = read_articles(spark, f"{data_root()}/odd").select("text").unionByName(
        read_articles(spark, f"{data_root()}/sf0.01").select("text")
    )
    extra = spark.createDataFrame(
        [
            ("\u0130\u212a\u0131\u017f\u1e9e \u2019T\u00a0is \u00c5\u212b x\u3000y \U0001f600",),
            ("a\x00b\x7fc\x0bd\x1fe \u4e2d\u6587 caf\u00e9-au-lait, 3.14 {x} [y] 'z'",),
            (None,),
        ],
        "text string",
    )
    diff = texts.unionByName(extra).where(~clean_text(F.col("text")).eqNullSafe(steps))
    assert diff.count() == 0
