"""Long phrases, tag rules, repaired tags and sketched top words against plain-Python statements."""

from collections import Counter, defaultdict
from itertools import combinations

import pytest
from brute import parse, tokens
from data_folder import data_root

from tagsift.operators.approx import heavy_hitters
from tagsift.operators.articles import prepare_articles
from tagsift.operators.scoring import tag_word_terms
from tagsift.operators.tag_repair import misspelt_tags, repair_tags
from tagsift.operators.tag_rules import tag_rules
from tagsift.operators.tags import article_tag_sets
from tagsift.sources.tables import read_articles, read_stop_words, read_world_articles


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request):
    return f"{data_root()}/{request.param}"


def test_tag_rules(spark, folder):
    sets = article_tag_sets(prepare_articles(read_articles(spark, folder)))
    rows = [frozenset(r.tags) for r in sets.collect()]
    counts = Counter(frozenset(c) for tags in rows for n in range(1, len(tags) + 1) for c in combinations(tags, n))
    rules = {}
    for tags, n in counts.items():
        for then in tags if n >= 5 and len(tags) > 1 else ():
            confidence = n / counts[tags - {then}]
            if confidence >= 0.5:
                rules[tags - {then}, then] = n, confidence, confidence / (counts[frozenset([then])] / len(rows))
    kept = {k: v for k, v in rules.items() if not any(s < k[0] and t == k[1] and w[1] >= v[1] for (s, t), w in rules.items())}
    found = tag_rules(sets).collect()
    assert all(r.if_tags == sorted(r.if_tags) for r in found)
    got = {(frozenset(r.if_tags), r.then_tag): (r.articles, pytest.approx(r.confidence), pytest.approx(r.lift)) for r in found}
    assert len(got) == len(found) and got == kept


def test_rules_of_larger_sets(spark):
    rows = [(["a", "b", "c"],)] * 6 + [(["a"],)] * 7 + [(["b"],)] * 7 + [([],)] * 5
    found = {(*r.if_tags, r.then_tag): r.confidence for r in tag_rules(spark.createDataFrame(rows, "tags array<string>")).collect()}
    assert found == {("a", "b", "c"): 1.0, ("c", "a"): 1.0, ("c", "b"): 1.0}
    assert tag_rules(spark.createDataFrame([], "tags array<string>")).count() == 0


def one_edit(a, b):
    """Whether one added, lost, replaced or swapped character turns a into b."""
    if abs(len(a) - len(b)) > 1 or a == b:
        return False
    i = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
    return a[i + 1 :] == b[i:] or a[i:] == b[i + 1 :] or a[i + 1 :] == b[i + 1 :] or (a[i : i + 2] == b[i : i + 2][::-1] and a[i + 2 :] == b[i + 2 :])


def test_repaired_tags(spark, folder):
    tables = {"articles": read_articles(spark, folder), "world_articles": read_world_articles(spark, folder)}
    lists = {}
    for name, table in tables.items():
        for r in table.select("article_id", "tags").collect():
            tags = [" ".join(t.replace("\xa0", " ").split()).lower() for t in (parse(r.tags)[0] if r.tags is not None else []) if t is not None]
            lists[name, r.article_id] = list(dict.fromkeys(t for t in tags if t))
    counts = Counter(t for tags in lists.values() for t in tags)
    plain = [t for t in counts if not any(c in "0123456789" for c in t)]
    to = {}
    for t in plain:
        better = [s for s in plain if len(t) >= 5 and counts[s] >= 10 * counts[t] and one_edit(t, s)]
        if better:
            to[t] = min(better, key=lambda s: (-counts[s], s))
    last = lambda t: last(to[t]) if t in to else t
    errors, corrected = repair_tags(tables)
    assert to and {tuple(r) for r in errors.collect()} == {(t, counts[t], last(t), counts[last(t)]) for t in to}
    assert {(r.source, r.article_id): r.tags for r in corrected.collect()} == {k: list(dict.fromkeys(map(last, tags))) for k, tags in lists.items()}


def test_chains_and_swaps_of_typing_errors(spark):
    # Made-up tags.
    counts = [("gardening", 1000), ("gardenin", 50), ("gardenn", 2), ("gadrening", 3), ("ghost", 1), ("gosth", 90), ("tags1", 1), ("tags", 900), ("été à", 1), ("eté à", 30)]
    found = misspelt_tags(spark.createDataFrame(counts, "tag string, articles long"))
    assert {(r.tag, r.correction) for r in found.collect()} == {
        ("gardenin", "gardening"), ("gardenn", "gardening"), ("gadrening", "gardening"), ("été à", "eté à"),
    }


def test_sketched_top_words(spark, folder):
    articles, stop_words = read_articles(spark, folder), read_stop_words(spark, folder)
    stops = [r.word for r in stop_words.collect() if r.word is not None]
    counts = defaultdict(Counter)
    for r in articles.select("text", "tags").collect():
        if r.text is not None and r.tags is not None:
            words = Counter(tokens(r.text, stops))
            for tag in parse(r.tags)[0]:
                counts[None if tag is None else tag.lower()].update(words)
    terms = tag_word_terms(prepare_articles(articles), stop_words, marker=False)
    for tracked in (10_000, 4_000):
        found = defaultdict(dict)
        for r in heavy_hitters(terms, tracked=tracked).collect():
            found[r.tag][r.word] = r.est_count
        assert found.keys() == {t for t in counts if counts[t]}
        for tag, words in found.items():
            total, exact = sum(counts[tag].values()), counts[tag].most_common(10)
            assert len(words) == len(exact) and all(abs(n - counts[tag][w]) <= 0.001 * total for w, n in words.items())
            assert all(w in words for w, n in exact if n > exact[-1][1] + 0.002 * total)
