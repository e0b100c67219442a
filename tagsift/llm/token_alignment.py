"""Which tokens of two tokenizers cover the same bytes of a text.

Both tokenizers cut the same bytes, so aligning them means merging two sorted lists of token ends. The
merged order is cut into pieces of equal length: a binary search along each cut's diagonal finds how many ends
of either list lie before it, and then every piece is merged by itself, all of them at the same pace. Each
step emits the pair of tokens that overlap there. Places where both tokenizers end a token close a group; groups
that run over a cut are stitched together by counting those places over all pieces.

How many documents link a pair of tokens is counted over the whole corpus. Documents are handled in chunks,
and a chunk looks up each pair once, however many of its documents have it.
"""

from __future__ import annotations

import hashlib
import os
from array import array
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagsift.llm.packing import REMEMBERED_WORDS, WordTokenizer, default_tokenizer
from tagsift.sources.workspace import fresh_path

PIECE_TOKENIZER_FILE = "piece_bpe_32k.model"
# Steps of the merged order in one piece.
PIECE_STEPS = 64
# Bytes of text that are aligned at a time; a longer document is aligned by itself.
ALIGNED_BYTES = 1_000_000
# Pairs in the documents of a chunk, from which on the next chunk begins.
CHUNK_PAIRS = 2_000_000

_ALIGNED = "chunk long, doc_id string, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string"
_SCHEMA = f"{_ALIGNED}, pairs binary, times binary, found array<long>, docs array<long>"
_RESULT = "doc_id string, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string"


class ByteTokenizer:
    """Ids of a byte-level BPE tokenizer, in which special tokens are ordinary text."""

    def __init__(self, path: str):
        self.words = WordTokenizer(path)
        tokens = self.words.any_text
        self.tokens = [tokens.decode_single_token_bytes(i) for i in range(len(tokens.token_byte_values()))]

    def __call__(self, text: str) -> np.ndarray:
        return np.frombuffer(self.words.plain_ids(text), np.uint32)


class PieceTokenizer(dict):
    """Ids of a sentence-piece BPE tokenizer, which puts a space before each text; maps words to their ids.

    No piece has a space behind another character, so words between single spaces can be tokenised apart.
    """

    def __init__(self, path: str):
        import sentencepiece

        self.model = sentencepiece.SentencePieceProcessor(model_file=path)
        names = [self.model.id_to_piece(i) for i in range(self.model.get_piece_size())]
        self.tokens = [
            bytes([int(name[1:-1], 16)]) if self.model.is_byte(i) else name.replace("▁", " ").encode()
            for i, name in enumerate(names)
        ]
        self.apart = not any("▁" in name.lstrip("▁") for name in names)

    def __missing__(self, word: str) -> bytes:
        ids = self[word] = array("I", self.model.encode(word, num_threads=1)).tobytes()
        return ids

    def __call__(self, text: str) -> np.ndarray:
        if not self.apart or "  " in text or text[:1] == " " or text[-1:] in ("", " "):
            return np.array(self.model.encode(text, num_threads=1), np.uint32)
        if len(self) > REMEMBERED_WORDS:
            self.clear()
        return np.frombuffer(b"".join(map(self.__getitem__, text.split(" "))), np.uint32)


def merge_path(ends_a: np.ndarray, ends_b: np.ndarray, steps: int = PIECE_STEPS) -> tuple[np.ndarray, np.ndarray]:
    """For each step of the merged order, the first end of either list that is not passed yet; of equal ends a's is first."""
    n_a, n_b = len(ends_a), len(ends_b)
    diagonals = np.arange(0, n_a + n_b, steps)
    low, high = np.maximum(0, diagonals - n_b), np.minimum(diagonals, n_a)
    while (searched := low < high).any():
        at = (low + high) // 2
        before = ends_a[np.minimum(at, n_a - 1)] <= ends_b[np.clip(diagonals - 1 - at, 0, n_b - 1)]
        low, high = np.where(searched & before, at + 1, low), np.where(searched & ~before, at, high)
    last = np.iinfo(np.int64).max
    ends_a, ends_b = np.append(ends_a, last), np.append(ends_b, last)
    i, j = low, diagonals - low
    passed_a, passed_b = (np.empty((steps, len(diagonals)), np.int64) for _ in range(2))
    for step in range(steps):
        passed_a[step], passed_b[step] = i, j
        from_a = (ends_a[i] <= ends_b[j]) & (i < n_a)
        i, j = i + from_a, np.minimum(j + ~from_a, n_b)
    return passed_a.T.ravel()[: n_a + n_b], passed_b.T.ravel()[: n_a + n_b]


class Aligner:
    """Aligns the tokens of many texts at once."""

    def __init__(self, path_a: str, path_b: str):
        self.a, self.b = ByteTokenizer(path_a), PieceTokenizer(path_b)
        self.sizes = [np.array([len(t) for t in side.tokens], np.int64) for side in (self.a, self.b)]
        numbers = [str(i) for i in range(max(map(len, self.sizes)))]
        self.inner, self.last_a, self.last_b = (np.array([n + sign for n in numbers], object) for sign in ",|;")

    def tokens(self, text: str | None) -> tuple[np.ndarray, np.ndarray]:
        """The ids of both tokenizers; none unless both give back the bytes of the text."""
        if text:
            spaced = " " + text
            ids = self.a(spaced), self.b(text)
            data = spaced.encode("utf-8", "surrogatepass")
            if all(b"".join(map(side.tokens.__getitem__, x.tolist())) == data for side, x in zip((self.a, self.b), ids, strict=True)):
                return ids
        return np.empty(0, np.uint32), np.empty(0, np.uint32)

    def align(self, tokens: list[tuple[np.ndarray, np.ndarray]]) -> Iterator[tuple[int, int, str, np.ndarray, np.ndarray]]:
        """Per text: groups, links, digest of the groups, distinct pairs and how often each is linked.

        A pair is one number: a's id in the upper 32 bits and b's in the lower.
        """
        begins = [np.cumsum([0] + [len(t[side]) for t in tokens]) for side in (0, 1)]
        ids_a, ids_b = (np.concatenate([t[side] for t in tokens]).astype(np.int64) for side in (0, 1))
        if not len(ids_a):
            yield from ((0, 0, "", ids_a, ids_a) for _ in tokens)
            return
        # Both sides of a text have equally many bytes, so ends can run on from text to text.
        ends_a, ends_b = np.cumsum(self.sizes[0][ids_a]), np.cumsum(self.sizes[1][ids_b])
        i, j = merge_path(ends_a, ends_b)
        open_a = i < len(ids_a)
        linked = open_a & (ends_a[np.minimum(i, len(ids_a) - 1)] - self.sizes[0][ids_a[np.minimum(i, len(ids_a) - 1)]] < ends_b[j])
        # Where a's token has ended and b's ends at the same place, a group closes.
        closed_a, closed_b = i[~linked], j[~linked] + 1
        counts_a, counts_b = np.diff(closed_a, prepend=0), np.diff(closed_b, prepend=0)

        place_a = np.arange(len(ids_a)) + np.repeat(closed_b - counts_b, counts_a)
        place_b = np.arange(len(ids_b)) + np.repeat(closed_a, counts_b)
        written = np.empty(len(ids_a) + len(ids_b), object)
        written[place_a], written[place_b] = self.inner[ids_a], self.inner[ids_b]
        written[place_a[closed_a - 1]] = self.last_a[ids_a[closed_a - 1]]
        written[place_b[closed_b - 1]] = self.last_b[ids_b[closed_b - 1]]

        i, j = i[linked], j[linked]
        pairs = (ids_a[i] << 32) + ids_b[j]
        links = np.searchsorted(i, begins[0])
        groups = np.searchsorted(closed_a, begins[0], "right")
        for n in range(len(tokens)):
            first, last = begins[0][n] + begins[1][n], begins[0][n + 1] + begins[1][n + 1]
            if first == last:
                yield 0, 0, "", pairs[:0], pairs[:0]
                continue
            text = "".join(written[first:last].tolist())[:-1]
            found, times = np.unique(pairs[links[n] : links[n + 1]], return_counts=True)
            yield int(groups[n + 1] - groups[n]), int(links[n + 1] - links[n]), hashlib.sha256(text.encode()).hexdigest(), found, times


def _batches(texts: list[str | None]) -> Iterator[tuple[int, int]]:
    """Stretches of texts that are aligned together."""
    first, size = 0, 0
    for n, text in enumerate(texts):
        if size and size + len(text or "") > ALIGNED_BYTES:
            yield first, n
            first, size = n, 0
        size += len(text or "")
    yield first, len(texts)


def align_tokenizers(docs: DataFrame, tokenizer_a: str | None = None, tokenizer_b: str | None = None) -> DataFrame:
    """``doc_id, n_a, n_b, n_groups, n_links, n_best, count_sum, groups_sha256`` for every row of ``docs``.

    ``tokenizer_a`` is the rank file of a byte-level BPE tokenizer and ``tokenizer_b`` a sentence-piece model, both
    on every executor. Texts are read with a space in front. A group is a stretch of bytes that both tokenizers cut off and neither of
    them cuts at a common place inside. A link is a pair of tokens whose bytes overlap. A pair of ids counts
    once for each document that links it: ``count_sum`` adds the counts of all links, and ``n_best`` tells how many links have
    the highest count of their first id. ``groups_sha256`` is the digest of the groups written as ``a1,a2|b1;a3|b2``.

    Null and empty texts, and texts that a tokenizer doesn't keep byte by byte, have no tokens: zeros and an
    empty digest. Repeated rows count each by itself, and an empty table gives no rows.
    """
    spark = docs.sparkSession
    path_a = tokenizer_a or default_tokenizer()
    path_b = tokenizer_b or os.path.join(os.environ["TOKENIZER_DIR"], PIECE_TOKENIZER_FILE)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        aligner = Aligner(path_a, path_b)
        columns = [c.split(" ")[0] for c in _SCHEMA.split(", ")]
        chunk, rows, seen = TaskContext.get().partitionId() << 32, [], []

        def finished() -> pd.DataFrame:
            # Documents name their pairs by their places among the chunk's distinct ones.
            found, at, docs = np.unique(np.concatenate(seen), return_inverse=True, return_counts=True)
            places = np.split(at.astype(np.int32), np.cumsum([len(x) for x in seen])[:-1])
            written = [(*row, x.tobytes(), times.tobytes(), None, None) for (*row, times), x in zip(rows, places, strict=True)]
            return pd.DataFrame([*written, (chunk, *[None] * 8, found, docs)], columns=columns)

        for batch in batches:
            ids, texts = batch["doc_id"].tolist(), batch["text"].tolist()
            for first, last in _batches(texts):
                tokens = [aligner.tokens(text) for text in texts[first:last]]
                for doc_id, (a, b), (groups, links, digest, found, times) in zip(ids[first:last], tokens, aligner.align(tokens), strict=True):
                    rows.append((chunk, doc_id, len(a), len(b), groups, links, digest, times.astype(np.int32)))
                    seen.append(found)
                if sum(map(len, seen)) > CHUNK_PAIRS:
                    yield finished()
                    chunk, rows, seen = chunk + 1, [], []
        if rows:
            yield finished()

    def score(aligned: pd.DataFrame, known: pd.DataFrame) -> pd.DataFrame:
        known = known.sort_values("pair")
        counts, best = (known[c].to_numpy() for c in ("n", "best"))
        n_best, count_sum = [], []
        for found, times in zip(aligned["pairs"], aligned["times"], strict=True):
            at, times = np.frombuffer(found, np.int32), np.frombuffer(times, np.int32)
            n_best.append(int(times[best[at]].sum()))
            count_sum.append(int((times * counts[at]).sum()))
        return aligned.assign(n_best=n_best, count_sum=count_sum)[[c.split(" ")[0] for c in _RESULT.split(", ")]]

    # Ids travel as text, since pandas turns whole numbers into inexact ones where some are null.
    path = fresh_path(spark, "aligned")
    docs.select(F.col("doc_id").cast("string").alias("doc_id"), "text").mapInPandas(run, _SCHEMA).write.parquet(path)
    # Read apart, so that Spark can tell the columns of both sides from each other.
    aligned, chunks = (spark.read.schema(_SCHEMA).parquet(path) for _ in range(2))

    held = chunks.where("found is not null").select("chunk", F.inline(F.arrays_zip("found", "docs"))).withColumnRenamed("found", "pair")
    counts = held.groupBy("pair").agg(F.sum("docs").alias("n")).withColumn("a", F.shiftright("pair", 32))
    highest = counts.groupBy("a").agg(F.max("n").alias("most"))
    scored = counts.join(highest, "a").select("pair", "n", (F.col("n") == F.col("most")).alias("best"))
    known = held.select("chunk", "pair").join(scored, "pair")
    result = aligned.where("found is null").drop("found", "docs").groupBy("chunk").cogroup(known.groupBy("chunk")).applyInPandas(score, _RESULT)
    return result.withColumn("doc_id", F.col("doc_id").cast("long"))

