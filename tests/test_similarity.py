"""Tag profile similarity against a pair-by-pair statement of the definition."""

import math
from itertools import combinations

import pandas as pd
import pytest

from tagsift.operators import pairs

# Made-up profiles: a word held by every tag, a tag sharing nothing, a null
# tag, tags that differ only past ASCII, and one tag with a single word.
ROWS = [
    ("data engineering", "data", 0.5),
    ("data engineering", "pipeline", 1.25),
    ("data engineering", "spark", 2.0),
    ("remote work", "data", 0.75),
    ("remote work", "home", 3.0),
    ("remote work", "pipeline", 0.1),
    ("ai", "data", 1e-9),
    ("ai", "model", 4.0),
    ("café", "data", 0.3),
    ("cafe", "data", 0.3),
    ("cafe", "spark", 0.2),
    ("loner", "solitude", 1.0),
    (None, "data", 9.0),
    (None, "spark", 9.0),
]


def brute(rows):
    prof = {}
    for tag, word, x in rows:
        if tag is not None:
            prof.setdefault(tag, {})[word] = x
    out = {}
    for a, b in combinations(sorted(prof), 2):
        common = set(prof[a]) & set(prof[b])
        if not common:
            continue
        dot = sum(prof[a][w] * prof[b][w] for w in common)
        na = math.sqrt(sum(v * v for v in prof[a].values()))
        nb = math.sqrt(sum(v * v for v in prof[b].values()))
        out[(a, b)] = (len(common), dot / (na * nb))
    return out


def check(got, want):
    assert set(got) == set(want)
    for key, (shared, cosine) in want.items():
        assert got[key][0] == shared
        assert got[key][1] == pytest.approx(cosine, rel=1e-12, abs=1e-15)


@pytest.mark.parametrize("buckets", [1, 3, None])
def test_similarity_matches_pairwise_definition(spark, buckets):
    df = spark.createDataFrame(ROWS, "tag string, word string, total_tfidf double")
    got = {
        (r.tag_a, r.tag_b): (r.shared_words, r.cosine)
        for r in pairs.tag_similarity(df, buckets=buckets).collect()
    }
    check(got, brute(ROWS))


def test_bucket_gram_in_small_blocks():
    """Tag blocks and word chunks of one or two cells give the same partials."""
    pdf = pd.DataFrame([r for r in ROWS if r[0] is not None], columns=["tag", "word", "total_tfidf"])
    whole = pairs._make_bucket_gram(pairs._BLOCK_CELLS)(pdf)
    for cells in (1, 2, 5):
        part = pairs._make_bucket_gram(cells)(pdf)
        key = ["tag_a", "tag_b"]
        merged = whole.merge(part, on=key, suffixes=("", "_p"), how="outer")
        assert len(merged) == len(whole) == len(part)
        assert (merged.shared_words == merged.shared_words_p).all()
        assert merged["dot"].to_numpy() == pytest.approx(merged["dot_p"].to_numpy(), rel=1e-12)


def test_similarity_on_scored_corpus(spark):
    from data_folder import data_root

    from tagsift.operators.articles import prepare_articles
    from tagsift.operators.scoring import score_tags
    from tagsift.sources.tables import read_articles, read_stop_words

    d = f"{data_root()}/sf0.01"
    scores = score_tags(prepare_articles(read_articles(spark, d)), read_stop_words(spark, d))
    tfidf = scores.tag_word_tfidf
    rows = [(r.tag, r.word, r.total_tfidf) for r in tfidf.collect()]
    got = {
        (r.tag_a, r.tag_b): (r.shared_words, r.cosine)
        for r in pairs.tag_similarity(tfidf).collect()
    }
    check(got, brute(rows))
