"""Each operator on small rows made up for the test, against a plain statement of its result."""

import hashlib
import itertools
import os
import random
import re
from collections import Counter

import numpy as np
import pytest

from tagsift.llm import mixing, packing, personal_data, secret_scan, shingle_join, toxicity, url_filter, vector_forest, warc, winnowing

DOCS = "doc_id long, text string, source string, score string"


def documents(spark, texts):
    """Texts with ids from 0 on, and a column whose name an operator also uses."""
    return spark.createDataFrame([(i, t, None if i % 3 else "a", "x") for i, t in enumerate(texts)], DOCS)


def test_urls(spark):
    urls = [None, "no scheme", "https://A.org/x", "http://b.example.org/es/1", "http://c.com/a/casino-win", "http://c.com/cheap/pills",
            "http://c.com/cheap", "http://x.com/glass?free=bets", "http://example.org/en/12#top", "http://x.org"]
    rows = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    found = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in url_filter.judge_urls(rows).collect()}
    assert found == {
        0: ("", "", None, "allow"), 1: ("", "", None, "allow"), 2: ("a.org", "/x", "org/", "allow"),
        3: ("b.example.org", "/es/1", "example.org/es/", "block"), 4: ("c.com", "/a/casino-win", None, "block"),
        5: ("c.com", "/cheap/pills", None, "block"), 6: ("c.com", "/cheap", None, "allow"), 7: ("x.com", "/glass", None, "allow"),
        8: ("example.org", "/en/12", "example.org/en/1", "block"), 9: ("x.org", "", None, "allow"),
    }


def test_shared_passage_shares_a_fingerprint_hash():
    rng = random.Random(3)
    text = lambda n: "".join(rng.choice("abcdefghij klmnop") for _ in range(n))
    for _ in range(50):
        passage = "".join(rng.choice("qrstuvwxyz") for _ in range(winnowing.GRAM + winnowing.WINDOW - 1))
        one, two = (winnowing.winnow(text(300) + passage + text(200))[0] for _ in range(2))
        assert set(one.tolist()) & set(two.tolist())


def test_edited_texts(spark):
    texts = ["é" * 10, None, "abc def ghi " * 40, "", "x", "abc def ghi " * 40]
    rows = {r.doc_id: r for r in winnowing.edited_fingerprints(documents(spark, texts)).collect()}
    for i, text in enumerate(texts):
        text, after = text or "", texts[i - 1] or ""
        cut = len(text) // 3
        edited = text[: len(text) - cut] + after[:cut]
        assert rows[i].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        assert rows[i].n_chars == len(text) and 0 <= rows[i].near_edited <= 1
    assert rows[2].fingerprint == rows[5].fingerprint


def test_vectors_match_brute_force(spark):
    rng = np.random.default_rng(1)
    base = rng.standard_normal((300, 16))
    vectors = np.concatenate([base, base[:80] + 0.1 * rng.standard_normal((80, 16)), base[:20]]).astype(np.float32)
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(1000, None), (1001, [0.0] * 16), (1002, [float("nan")] * 16)]
    found = {r.vec_id: r for r in vector_forest.near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>"), leaf_rows=60).collect()}
    unit = vectors.astype(float) / np.linalg.norm(vectors.astype(float), axis=1, keepdims=True)
    near = (unit @ unit.T >= 0.95) & ~np.eye(len(unit), dtype=bool)
    assert sum(found[i].n_links for i in range(len(unit))) >= 0.95 * near.sum()
    assert all(found[i].n_links <= near[i].sum() for i in range(len(unit)))
    assert all(found[i].n_links == 0 and found[i].kept for i in (1000, 1001, 1002))


def test_best_fit_places_every_piece_once():
    rng = random.Random(5)
    counts = Counter(rng.choice([1, 2, 3, 7, 50, 51, 64, 100]) for _ in range(5000))
    used, ranks = {}, Counter()
    for length, first, last, sequence, each, offset in packing.best_fit(counts, 100):
        assert first == ranks[length]
        ranks[length] = last
        for rank in range(first, last):
            at = sequence + (rank - first) // each, offset + (rank - first) % each * length
            used.setdefault(at[0], []).append((at[1], length))
    assert ranks == counts
    for places in used.values():
        assert [at for at, _ in sorted(places)] == list(itertools.accumulate([0] + [n for _, n in sorted(places)]))[:-1]
    # No two pieces of 51 or more, nor one of these and a 50, fit together.
    assert len(used) <= counts[100] + counts[64] + counts[51] + counts[50] / 2 + 1


def test_tokens_equal_the_tokenizer():
    from tokenizers import Tokenizer

    folder = os.environ["TOKENIZER_DIR"]
    plain = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    words = packing.WordTokenizer(packing.default_tokenizer())
    rng = random.Random(2)
    parts = [" ", " ", "  ", "\n", "\t", "a", "It's", "é", "日本", "12", "!", "\x00", "😀", " the", "\r\n", "<|endoftext|>", "<|endof"]
    for _ in range(3000):
        text = "".join(rng.choice(parts) for _ in range(rng.randint(0, 9)))
        assert words.ids(text) == np.array(plain.encode(text, add_special_tokens=False).ids, "<u4").tobytes()


@pytest.mark.parametrize("weights", [{"a": 0.9, "b": 0.1}, {"a": 0.7, "b": 0.2999, "c": 0.0001}, {"a": 5, "b": 2, "c": 1, "d": 2, "e": 0.3}])
def test_mixing_stays_within_one_block_of_the_given_weights(weights):
    total, placed = sum(weights.values()), Counter()
    shares = mixing.whole_shares(weights, 10**6)
    for slot, (source, block, release, deadline) in zip(range(50_000), mixing.serve(shares, 0)):
        if slot % 997 == 0:
            assert mixing.placed_before(shares, slot) == {s: placed[s] for s in weights}
        assert block == placed[source] and release <= slot < deadline
        placed[source] += 1
        assert all(abs(placed[s] - (slot + 1) * w / total) < 1 + 1e-6 for s, w in weights.items())


def test_mixing_gives_every_row_a_place_of_its_own(spark):
    sizes = {"a": 3000, "b": 700, None: 40, "": 1}
    docs = spark.createDataFrame([(i, s) for s, n in sizes.items() for i in range(n)], "doc_id long, source string")
    rows = mixing.mix_sources(docs, {"a": 0.9, "b": 0.1}, block_rows=1, range_slots=100).collect()
    assert sorted(r.position for r in rows) == list(range(sum(sizes.values())))
    assert Counter(r.row.source for r in rows) == sizes
    assert all(r.release <= r.slot < r.deadline for r in rows)


PERSONAL = ["a@b.c_x@d.ef 1.2.3.4.5.6.7.8 999.1.1.1", "4111 1111 1111 1111 é 4111111111111112", "+1 (017) 555-7713 x", None, "", "0" * 5000]


def test_personal_data(spark):
    found = {r.doc_id: r for r in personal_data.personal_data_report(documents(spark, PERSONAL)).collect()}
    assert (found[0].n_email, found[0].n_ip, found[1].n_card, found[2].n_phone) == (2, 2, 1, 1)
    assert found[1].spans == "card:0:19" and found[3].base_sha256 == hashlib.sha256(b"").hexdigest()


# Credentials made up for the test.
SECRETS = ["token=abc secret: abcdefghij", "token=api_key: abcdefghij", "AKIA" + "A" * 12, "é " + "deadbeef" * 5, None, "", "token=abc secret: abcdefghij"]


def test_secrets_are_scanned_once_per_text(spark, scratch):
    docs = documents(spark, SECRETS)
    ledger = f"{scratch}/ledger"
    first = {r.doc_id: [(s.kind, s.start, s.stop) for s in r.spans] for r in secret_scan.scan_versions(docs, ledger).collect()}
    assert first == {0: [("assign", 10, 28)], 1: [], 2: [("access", 0, 16)], 3: [("hex", 2, 42)], 4: [], 5: [], 6: [("assign", 10, 28)]}
    scanned = spark.read.parquet(ledger).count()
    assert scanned == 5
    secret_scan.scan_versions(docs, ledger).collect()
    assert spark.read.parquet(ledger).count() == scanned


def test_archives_round_trip(spark):
    fake = "x" * 90 + "\r\n\r\nWARC/1.0\r\nContent-Length: 7\r\n\r\nabcdefg\r\n\r\nWARC/1.0\r\n"  # a made-up record inside a page
    pages = [None, "", "short", "short", "y" * 200, "y" * 200, fake, fake]
    rows = spark.createDataFrame([(i, f"http://x/{i}", p) for i, p in enumerate(pages)], "page_id long, url string, html string")
    found = {r.page_id: r for r in warc.archive_round_trip(rows).collect()}
    for i, page in enumerate(pages):
        data = (page or "").encode()
        assert (found[i].payload_bytes, found[i].payload_digest) == (len(data), hashlib.sha256(data).hexdigest())
    assert {i: r.refers_to for i, r in found.items() if r.record_type == "revisit"} == {5: 4, 7: 6}


@pytest.mark.parametrize(("width", "percent"), [(3, 90), (5, 80)])
def test_shingle_join_matches_brute_force(spark, width, percent):
    rng = random.Random(width)
    texts = [None, "", " \t ", "one", "One", "two words"]
    for _ in range(12):
        base = [rng.choice("abcdefghijklmnopqrst") + rng.choice("xyz") for _ in range(rng.randint(20, 150))]
        for _ in range(6):
            copy = base[:]
            for _ in range(rng.randint(0, 3)):
                copy[rng.randrange(len(copy))] = "new"
            texts.append(" ".join(copy))
    found = {r.doc_id: r for r in shingle_join.join_similar(documents(spark, texts), width, percent).collect()}
    words = [re.findall(r"[^\x20\x09-\x0D]+", (t or "").lower()) for t in texts]
    sets = [{tuple(w[i : i + width]) for i in range(max(1, len(w) - width + 1))} if w else set() for w in words]
    top = list(range(len(sets)))
    for _ in sets:
        for i, j in itertools.combinations(range(len(sets)), 2):
            if sets[i] and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j]):
                top[i] = top[j] = min(top[i], top[j])
    assert [found[i].n_shingles for i in range(len(sets))] == [len(s) for s in sets]
    assert [found[i].component_id for i in range(len(sets))] == top


def test_toxicity_learns_terms_from_labels(spark):
    rng = random.Random(4)
    texts = [" ".join(rng.choice(["the", "of", "and", "sun", "sea"]) for _ in range(40)) + (f" zorbl{rng.choice('aeiou')}n{i}" if i % 4 == 0 else "") for i in range(400)]
    docs = documents(spark, texts)
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(400)], "doc_id long, toxic int")
    rows = toxicity.score_toxicity(docs, toxicity.learn_lexicon(docs, labels)).where("held_out").collect()
    assert rows and all(r.predicted == (r.doc_id % 4 == 0) for r in rows)
    seed = {r.doc_id: r.predicted for r in toxicity.score_toxicity(documents(spark, ["1d10t m0r0n", None, "", "a trash can"])).collect()}
    assert seed == {0: 1, 1: 0, 2: 0, 3: 0}


def test_empty_tables(spark):
    docs = documents(spark, []).select("doc_id", "text", "source")
    for operator in (packing.pack, winnowing.edited_fingerprints, personal_data.personal_data_report, secret_scan.secret_report, shingle_join.join_similar, toxicity.score_toxicity, mixing.mix_sources):
        assert operator(docs).count() == 0, operator
    assert vector_forest.near_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0
    assert warc.archive_round_trip(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0
