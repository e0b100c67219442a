"""Tag literal parsing follows Python's literal rules, defects included."""

import pytest

from tagsift.functions.tags import parse_tags
from tagsift.operators.audit import ingest, tag_literal_audit

CASES = [
    ("['A', 'B c']", ["A", "B c"], "list"),
    ('["Women\'s", \'x\']', ["Women's", "x"], "list"),
    ("['a, b']", ["a, b"], "list"),
    ("['it\\'s']", ["it's"], "list"),
    ("[1, 2]", ["1", "2"], "list"),
    ("[]", [], "list"),
    ("['a'", [], "malformed"),
    ("", [], "malformed"),
    ("'a'", [], "not_list"),
    ("42", [], "not_list"),
    ("{'a': 1}", [], "not_list"),
    ("['a',]", ["a"], "list"),
    ("('a','b')", ["a", "b"], "tuple"),
    ("()", [], "tuple"),
    ("['a', None]", ["a", None], "list"),
    ("[True]", ["true"], "list"),
    ("['a\\xa0b']", ["a b"], "list"),
    ("['a'] junk", [], "malformed"),
    ("[null]", [], "malformed"),
    ("  ['A', 'A'] \n", ["A", "A"], "list"),
]


@pytest.mark.parametrize("raw,tags,status", CASES)
def test_parse(spark, raw, tags, status):
    df = spark.createDataFrame([(raw,)], "raw string")
    row = df.select(parse_tags(df.raw).alias("p")).first().p
    assert (row.tags, row.status) == (tags, status)


def test_audit_and_ingest_reasons(spark):
    rows = [
        (1, None, "['A']"),
        (2, "t", None),
        (3, "t", "['A'"),
        (4, "t", "'A'"),
        (5, "t", "[]"),
        (6, "t", "('A',)"),
        (7, "t", "['A', None]"),
        (7, "t", "['A', None]"),
    ]
    df = spark.createDataFrame(rows, "article_id long, text string, tags string")
    got = {r.outcome: (r.row_count, r.null_elements, r.kept) for r in tag_literal_audit(df).collect()}
    assert got == {
        "null_text": (1, 0, False),
        "null_tags": (1, 0, False),
        "malformed": (1, 0, False),
        "not_list": (1, 0, False),
        "empty": (1, 0, False),
        "tuple": (1, 0, True),
        "list": (2, 2, True),
    }
    reasons = sorted((r.article_id, r.accepted, r.reason) for r in ingest(df).collect())
    assert reasons == [
        (1, False, "null_text"),
        (2, False, "null_tags"),
        (3, False, "malformed"),
        (4, False, "not_list"),
        (5, False, "empty"),
        (6, True, None),
        (7, True, None),
        (7, True, None),
    ]


def test_surrogate_escapes_give_text(spark):
    """Made-up literals with an escaped emoji, and with half of one."""
    from pyspark.sql import functions as F

    from tagsift.functions.tags import parse_tags

    rows = spark.createDataFrame([(r"['\ud83d\ude00']",), (r"['a\ud83d']",)], "t string")
    assert [r.tags for r in rows.select(parse_tags(F.col("t")).alias("p")).select("p.tags").collect()] == [["\U0001f600"], ["a\ufffd"]]
