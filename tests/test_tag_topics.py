"""Topics of tags: known groups with bridges between them, and tags without links."""

from collections import defaultdict
from itertools import combinations

from tagsift.operators.articles import prepare_articles
from tagsift.operators.tag_topics import group_by_links, tag_topics


def test_bridges_do_not_merge_groups(spark):
    groups = ["abcde", "fghij", "klmno"]
    edges = [(a, b, 5) for g in groups for a, b in combinations(g, 2)] + [("a", "f", 4), ("j", "k", 4), ("o", "b", 3)]
    found = defaultdict(set)
    for r in group_by_links(spark.createDataFrame(edges, "a string, b string, weight long")).collect():
        found[r.group].add(r.node)
    assert sorted("".join(sorted(g)) for g in found.values()) == groups


def test_no_links(spark):
    rows = spark.createDataFrame([(1, "x", "['A']"), (2, "x", "['a', 'A', None]"), (3, "x", "['b']")], "article_id long, text string, tags string")
    assert {tuple(r) for r in tag_topics(prepare_articles(rows)).collect()} == {("a", "a", 1), ("b", "b", 1)}
