"""Aligned tokens against a plain comparison of all byte ranges."""

import hashlib
import os
import random
from collections import Counter

import numpy as np
import sentencepiece
from tokenizers import Tokenizer

from data_folder import data_root
from tagsift.llm import token_alignment

FOLDER = os.environ["TOKENIZER_DIR"]


def plain_tokens(texts):
    """(id, bytes) of every token by the tokenizers' own libraries; none where they change the text."""
    a = Tokenizer.from_file(f"{FOLDER}/byte_bpe_50k.json")
    a.encode_special_tokens = True
    b = sentencepiece.SentencePieceProcessor(model_file=f"{FOLDER}/piece_bpe_32k.model")
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    signs = {chr(i): i for i in visible} | {chr(256 + n): i for n, i in enumerate(i for i in range(256) if i not in visible)}

    def piece(i):
        name = b.id_to_piece(i)
        return bytes([int(name[3:5], 16)]) if b.is_byte(i) else name.replace("▁", " ").encode()

    for text in texts:
        both = [], []
        if text:
            both = (
                [(i, bytes(signs[c] for c in a.id_to_token(i))) for i in a.encode(" " + text, add_special_tokens=False).ids],
                [(i, piece(i)) for i in b.encode(text)],
            )
        same = all(b"".join(t for _, t in side) == (" " + text).encode() for side in both) if text else True
        yield both if same else ([], [])


def plain_alignment(texts):
    rows, counts = [], Counter()
    for a, b in plain_tokens(texts):
        ranges = []
        for side in (a, b):
            ends = np.cumsum([len(t) for _, t in side]).tolist()
            ranges.append([(i, end - len(t), end) for (i, t), end in zip(side, ends, strict=True)])
        links = [(x[0], y[0]) for x in ranges[0] for y in ranges[1] if x[1] < y[2] and y[1] < x[2]]
        ends = sorted({x[2] for x in ranges[0]} & {y[2] for y in ranges[1]})
        groups = [
            "|".join(",".join(str(i) for i, _, end in side if start < end <= stop) for side in ranges)
            for start, stop in zip([0, *ends], ends)
        ]
        counts.update(set(links))
        rows.append((len(a), len(b), len(groups), links, hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else ""))
    highest = {}
    for (a, _), n in counts.items():
        highest[a] = max(n, highest.get(a, 0))
    return [(n_a, n_b, g, len(x), sum(counts[p] == highest[p[0]] for p in x), sum(counts[p] for p in x), d) for n_a, n_b, g, x, d in rows]


def odd_texts():
    """Texts made up for the test."""
    rng = random.Random(2)
    signs = ["a", "b", "Z", " ", "  ", "\n", "\t", "é", "語", "😀", "▁", "7", ".", "<|endoftext|>", "<s>", "don't", "\x00", " ", "ﬁ"]
    made = ["".join(rng.choices(signs, k=rng.randrange(1, 60))) for _ in range(150)]
    return [None, "", " ", "  x", "x ", "a  b", "a▁b", "word " * 300, "ab" * 900, *made, "word " * 300]


def test_matches_plain_comparison(spark, monkeypatch):
    monkeypatch.setattr(token_alignment, "CHUNK_PAIRS", 200)
    texts = odd_texts() + [t for (t,) in spark.read.parquet(f"{data_root()}/sf0.001/documents.parquet").select("text").collect() if t and len(t) < 3000]
    rows = spark.createDataFrame([(2**60 + i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, pairs string")
    found = sorted(map(tuple, token_alignment.align_tokenizers(rows.repartition(3)).collect()))
    assert found == [(2**60 + i, *row) for i, row in enumerate(plain_alignment(texts))]


def test_word_by_word_is_whole_text(spark):
    aligner = token_alignment.Aligner(f"{FOLDER}/byte_bpe_50k.tiktoken", f"{FOLDER}/piece_bpe_32k.model")
    for (text,) in spark.read.parquet(f"{data_root()}/sf0.01/documents.parquet").select("text").where("text <> ''").collect():
        assert aligner.b(text).tolist() == aligner.b.model.encode(text)


def test_merge_path_in_pieces_of_any_length():
    rng = np.random.default_rng(4)
    for steps in (1, 2, 7, 64):
        a, b = (np.sort(rng.choice(200, n, replace=False)) for n in (90, 33))
        passed = token_alignment.merge_path(a, b, steps)
        order = sorted([(end, 0) for end in a] + [(end, 1) for end in b])
        for side in (0, 1):
            assert passed[side].tolist() == [sum(s == side for _, s in order[:n]) for n in range(len(order))]


def test_empty_tables_and_missing_ids(spark):
    rows = spark.createDataFrame([(None, "one two"), (None, None), (3, "one two")], "doc_id long, text string")
    found = token_alignment.align_tokenizers(rows).collect()
    assert sorted((r.doc_id is None, r.n_groups) for r in found) == [(False, 2), (True, 0), (True, 2)]
    assert token_alignment.align_tokenizers(rows.where("false")).count() == 0
