"""Best-fit packing of tokenised documents into sequences of fixed length.

Lengths are whole numbers up to the sequence length, so documents of equal length,
and gaps of equal size, are interchangeable. Places are therefore planned for counts per length, a table never
longer than a sequence: the longest documents left take the smallest gaps that hold them (the gaps'
successors in sorted order), as many at a time as there are such gaps. Which document of a length gets which
place follows from its rank, and ranks and places are worked out in tasks.

Documents in a given order are packed stretch by stretch, so that the sequences keep that order.
"""

from __future__ import annotations

import base64
import json
import os
import re
import zlib
from array import array
from bisect import bisect_left, insort
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagsift.llm.numbering import numbered
from tagsift.sources.workspace import checkpointed

SEQUENCE_TOKENS = 2048
END_OF_DOCUMENT = 0
TOKENIZER_FILE = "byte_bpe_50k.tiktoken"
# How a byte-level BPE tokenizer splits a text into pieces; each piece's ids depend on it alone.
SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
# Words whose ids a worker remembers, about 200 bytes each.
REMEMBERED_WORDS = 800_000
# Places of an order that are packed together: enough to fill sequences, few enough to keep the order.
STRETCH = 4096

PIECES_SCHEMA = "doc_id string, piece int, start long, length long, ids_crc32 long, place long"
PIECE_COLUMNS = ["doc_id", "piece", "start", "length", "ids_crc32"]


class WordTokenizer(dict):
    """Ids of whole texts, looked up word by word; maps each word seen to its ids.

    A piece always ends before a space that follows a visible character or precedes one, so
    words between single spaces can be tokenised apart and remembered. Texts in which a space
    stands inside a longer run of white space are tokenised as they are. Tokens that the tokenizer's JSON
    file adds to the ranks, such as ``<|endoftext|>``, are single ids wherever a text holds them.
    """

    def __init__(self, path: str):
        import tiktoken

        with open(path, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.any_text = tiktoken.Encoding("text", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
        # Takes what it is given as one piece, which a space and letters are.
        self.one_piece = tiktoken.Encoding("piece", pat_str=r"[^\n]+", mergeable_ranks=ranks, special_tokens={})
        self.inner_space = re.compile(r" (?!\S)(?<=\s )")
        with open(os.path.splitext(path)[0] + ".json", encoding="utf-8") as file:
            added = json.load(file)["added_tokens"]
        if any(token[rule] for token in added for rule in ("single_word", "lstrip", "rstrip")):
            raise ValueError("added tokens that depend on the text around them are not supported")
        self.added = {token["content"]: array("I", [token["id"]]).tobytes() for token in added}
        # Of tokens that begin at one place, the longest counts.
        longest_first = sorted(self.added, key=len, reverse=True)
        self.any_added = re.compile(f"({'|'.join(map(re.escape, longest_first))})") if added else None

    def __missing__(self, word: str) -> bytes:
        encoding = self.one_piece if word.isalpha() else self.any_text
        ids = self[word] = array("I", encoding.encode_ordinary(" " + word)).tobytes()
        return ids

    def ids(self, text: str) -> bytes:
        """The text's ids as unsigned 32-bit numbers."""
        if any(token in text for token in self.added):
            parts = self.any_added.split(text)
            return b"".join(self.added[part] if i % 2 else self.plain_ids(part) for i, part in enumerate(parts))
        return self.plain_ids(text)

    def plain_ids(self, text: str) -> bytes:
        """The ids of a text without added tokens."""
        if self.inner_space.search(text):
            return array("I", self.any_text.encode_ordinary(text)).tobytes()
        if len(self) > REMEMBERED_WORDS:
            self.clear()
        first, *words = text.split(" ")
        return array("I", self.any_text.encode_ordinary(first)).tobytes() + b"".join(map(self.__getitem__, words))


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def token_pieces(
    docs: DataFrame, tokenizer: str | None = None, capacity: int = SEQUENCE_TOKENS, order: str | None = None
) -> DataFrame:
    """``doc_id, piece, start, length, ids_crc32, place``: each document's tokens, cut where longer than ``capacity``.

    ``tokenizer`` is a rank file that every executor has, with the tokenizer's JSON file beside it. A document is its text's ids and one
    end-of-document id. All pieces but the first are full. ``ids_crc32`` is the CRC-32 of a piece's ids as
    little-endian unsigned 32-bit numbers. ``place`` is the document's value of the column ``order``.
    """
    path = tokenizer or default_tokenizer()

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokenize = WordTokenizer(path)
        end = array("I", [END_OF_DOCUMENT]).tobytes()
        for batch in batches:
            rows = []
            for doc_id, text, place in batch.itertuples(index=False, name=None):
                tokens = tokenize.ids(text or "") + end
                start, n = 0, len(tokens) // 4
                stop = n % capacity or capacity
                for piece in range(-(-n // capacity)):
                    rows.append((doc_id, piece, start, stop - start, zlib.crc32(tokens[4 * start : 4 * stop]), place))
                    start, stop = stop, stop + capacity
            yield pd.DataFrame(rows, columns=[*PIECE_COLUMNS, "place"]).astype({"doc_id": object})

    # As text, since pandas turns whole numbers into inexact ones where some are null.
    place = F.col(order).cast("long") if order else F.lit(0).cast("long")
    pieces = docs.select(F.col("doc_id").cast("string"), "text", place.alias("place")).mapInPandas(run, PIECES_SCHEMA)
    return pieces.withColumn("doc_id", F.col("doc_id").cast("long"))


def best_fit(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int, int]]:
    """Where the pieces of each length go, by their rank among pieces of that length.

    Rows ``(length, first, last, sequence, each, offset)``: ranks ``first`` to ``last - 1`` go to consecutive
    sequences from ``sequence`` on, ``each`` of them to a sequence, the first at ``offset``.
    """
    plan: list[tuple[int, int, int, int, int, int]] = []
    gaps: dict[int, list[tuple[int, int]]] = {}  # size: runs of sequences (first, how many)
    sizes: list[int] = []
    opened = 0

    def leave(gap: int, first: int, n: int) -> None:
        if gap and n:
            if gap not in gaps:
                insort(sizes, gap)
            gaps.setdefault(gap, []).append((first, n))

    for length in sorted(counts, reverse=True):
        placed, total = 0, counts[length]
        while placed < total:
            at = bisect_left(sizes, length)
            if at < len(sizes):
                gap = sizes[at]
                first, n = gaps[gap].pop()
                if not gaps[gap]:
                    del gaps[gap], sizes[at]
            else:
                gap, first, n = capacity, opened, total
            each = min(gap // length, total - placed)
            used = min(n, (total - placed) // each)
            plan.append((length, placed, placed + used * each, first, each, capacity - gap))
            if first == opened:
                opened += used
            else:
                leave(gap, first + used, n - used)
            leave(gap - each * length, first, used)
            placed += used * each
    return plan


def pack(docs: DataFrame, tokenizer: str | None = None, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """``doc_id, piece, start, length, ids_crc32, sequence_id, offset``: a place for every piece.

    The pieces of a sequence follow each other without gaps from offset 0. Null and empty texts
    are documents of one token. Rows that repeat an id are packed each by itself, equal lengths are
    ranked by a hash of their id, and an empty table gives no rows.
    """
    spark = docs.sparkSession
    pieces = checkpointed(token_pieces(docs, tokenizer, capacity).select(PIECE_COLUMNS))
    counts = {r["length"]: r["n"] for r in pieces.groupBy("length").agg(F.count("*").alias("n")).collect()}
    plan = spark.createDataFrame(
        best_fit(counts, capacity), "length long, first long, last long, sequence long, each long, begin long"
    )
    ranked = numbered(pieces, "length", F.struct("doc_id", "piece"), "rank").alias("p")
    within = (F.col("rank") >= F.col("first")) & (F.col("rank") < F.col("last"))
    placed = ranked.join(F.broadcast(plan.alias("b")), (F.col("p.length") == F.col("b.length")) & within)
    nth = F.col("rank") - F.col("first")
    return placed.select(
        "doc_id",
        "piece",
        "start",
        "p.length",
        "ids_crc32",
        (F.col("sequence") + F.floor(nth / F.col("each"))).alias("sequence_id"),
        (F.col("begin") + nth % F.col("each") * F.col("p.length")).alias("offset"),
    )


def _pack_stretch(pieces: pd.DataFrame, capacity: int) -> pd.DataFrame:
    """One stretch's pieces with ``sequence`` (from 0) and ``offset``, sequences in the order of their first pieces."""
    pieces = pieces.sort_values(["place", "piece"], ignore_index=True)
    of_length = pieces.groupby("length").indices
    sequence, offset = np.zeros(len(pieces), np.int64), np.zeros(len(pieces), np.int64)
    for length, first, last, begin, each, at in best_fit({n: len(rows) for n, rows in of_length.items()}, capacity):
        rows, nth = of_length[length][first:last], np.arange(last - first)
        sequence[rows], offset[rows] = begin + nth // each, at + nth % each * length
    # Pieces are in order, so the sequences' first pieces are met in the order that numbers them.
    numbers = np.zeros(sequence.max() + 1, np.int64)
    numbers[sequence[offset == 0]] = np.arange(len(numbers))
    # Arrow takes some of the text columns that pandas puts together only as objects.
    return pieces.astype({"doc_id": object}).assign(sequence=numbers[sequence], offset=offset)


def pack_in_order(
    docs: DataFrame, order: str, tokenizer: str | None = None, capacity: int = SEQUENCE_TOKENS, stretch: int = STRETCH
) -> DataFrame:
    """The columns of ``pack``, with sequences that follow the documents' order.

    ``order`` is a column of whole numbers from 0 on, about one per document. Documents whose numbers lie in one
    stretch of ``stretch`` share sequences with each other only, and the stretches' sequences follow each other.
    """
    spark = docs.sparkSession
    pieces = token_pieces(docs, tokenizer, capacity, order)
    # As text, for the same reason as before tokenising.
    pieces = pieces.withColumn("doc_id", F.col("doc_id").cast("string")).withColumn("stretch", F.floor(F.col("place") / stretch))
    placed = checkpointed(
        pieces.groupBy("stretch").applyInPandas(
            lambda rows: _pack_stretch(rows, capacity), f"{PIECES_SCHEMA}, stretch long, sequence long, offset long"
        )
    )
    sizes = sorted(placed.groupBy("stretch").agg(F.max("sequence") + 1).collect())
    begins = accumulate((n for _, n in sizes), initial=0)
    table = spark.createDataFrame([(s, b) for (s, _), b in zip(sizes, begins)], "stretch long, begin long")
    return placed.join(F.broadcast(table), "stretch").select(
        F.col("doc_id").cast("long").alias("doc_id"),
        *PIECE_COLUMNS[1:],
        (F.col("begin") + F.col("sequence")).alias("sequence_id"),
        "offset",
    )
