"""Counting the words of texts inside tasks, by the definitions of :mod:`tagsift.functions.text`.

An article is one row with a few hundred distinct words. Sorting and comparing them in array functions
costs far more than a dictionary does, so texts are counted in Python, as bytes, a batch at a time. The functions
that tasks run are closures, so that workers need not be able to import this package.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from tagsift.functions.text import _CAPITALS_TO_ASCII, APOSTROPHE_VARIANTS, JAVA_WHITESPACE

TERMS_TYPE = "array<struct<word:string,tf:bigint>>"
# Texts that are Python objects at a time.
TEXTS_AT_ONCE = 200
# (tag, word) entries that a task adds up at a time.
ENTRIES_AT_ONCE = 4_000_000


def word_counter(stop_words: Iterable[str]) -> Callable[[bytes], Counter]:
    """A function from a text in UTF-8 to the counts of its words, without stop words in any case."""
    stops = frozenset(w.lower().encode() for w in stop_words)
    replaced = [(c.encode(), b"'") for c in APOSTROPHE_VARIANTS]
    replaced += [(c.encode(), to.encode()) for c, to in _CAPITALS_TO_ASCII.items()]
    capitals, small = bytes(range(65, 91)), bytes(range(97, 123))
    lower = bytes.maketrans(capitals, small)
    kept = capitals + small + b"'" + JAVA_WHITESPACE.encode()
    deleted = bytes(c for c in range(256) if c not in kept)

    def count(text: bytes) -> Counter:
        if not text.isascii():
            for character, to in replaced:
                text = text.replace(character, to)
        cleaned = text.translate(lower, deleted)
        found = Counter(words := cleaned.split())
        # An empty text is one empty word, and so is what precedes a leading space.
        if not cleaned or (words and cleaned[:1].isspace()):
            found[b""] += 1
        for word in stops.intersection(found):
            del found[word]
        return found

    return count


def count_words(text: Column, stop_words: Iterable[str]) -> Column:
    """The bag of words of each text, ``array<struct<word, tf>>`` in no fixed order; null texts have none."""
    count = word_counter(stop_words)
    at_once = TEXTS_AT_ONCE

    def run(texts: pa.Array) -> pa.Array:
        parts = []
        for start in range(0, max(1, len(texts)), at_once):
            words, counts, ends = [], [], [0]
            for value in texts.slice(start, at_once).to_pylist():
                found = {} if value is None else count(value)
                words += found
                counts += found.values()
                ends.append(len(words))
            terms = [pa.array(words, pa.binary()).cast(pa.string()), pa.array(counts, pa.int64())]
            parts.append(pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.StructArray.from_arrays(terms, ["word", "tf"])))
        return pa.concat_arrays(parts)

    return F.arrow_udf(run, TERMS_TYPE)(text.cast("binary"))


def tag_word_summer(stop_words: Iterable[str]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A function for ``mapInArrow`` that adds up the words of a task's rows by tag.

    It takes ``tags`` (array), ``text`` (binary) and any further columns, and gives ``tag``, the further columns, ``word,
    total_count, n_rows``. Each tagged row also counts once for the null word. As a task adds up so many entries
    at a time only, a tag and word may come several times.
    """
    count = word_counter(stop_words)
    texts_at_once, entries_at_once = TEXTS_AT_ONCE, ENTRIES_AT_ONCE

    class Numbers(dict):
        """Numbers its keys from 0 as they are first looked up."""

        def __missing__(self, key):
            self[key] = number = len(self)
            return number

    class Sums:
        def __init__(self):
            self.words, self.groups, self.entries = Numbers({None: 0}), Numbers(), 0
            # Of each article: its words with their counts, how many they are, its groups, how many they are.
            self.word_ids, self.counts, self.n_words, self.group_ids, self.n_groups = [], [], [], [], []

        def add(self, groups: list[tuple], found: Counter) -> None:
            self.word_ids += [0, *map(self.words.__getitem__, found)]
            self.counts += [0, *found.values()]
            self.n_words.append(len(found) + 1)
            self.group_ids += map(self.groups.__getitem__, groups)
            self.n_groups.append(len(groups))
            self.entries += (len(found) + 1) * len(groups)

        def batches(self, types: list[pa.DataType], names: list[str]) -> Iterator[pa.RecordBatch]:
            n_words = np.array(self.n_words, np.int64)
            starts = np.repeat(np.cumsum(n_words) - n_words, self.n_groups)
            n_words = np.repeat(n_words, self.n_groups)
            places = np.repeat(starts - (np.cumsum(n_words) - n_words), n_words) + np.arange(n_words.sum())
            keys = np.repeat(np.array(self.group_ids, np.int64), n_words) * len(self.words)
            keys += np.array(self.word_ids, np.int64)[places]
            order = np.argsort(keys)
            keys = keys[order]
            first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
            totals = np.add.reduceat(np.array(self.counts, np.int64)[places][order], first)
            rows = np.diff(np.append(first, len(keys)))
            group_ids, word_ids = np.divmod(keys[first], len(self.words))
            groups = [pa.array(values, kind) for values, kind in zip(zip(*self.groups, strict=True), types, strict=True)]
            words = pa.array(list(self.words), pa.binary()).cast(pa.string())
            for start in range(0, len(first), 50_000):
                part = slice(start, start + 50_000)
                columns = [values.take(pa.array(group_ids[part])) for values in groups]
                columns += [words.take(pa.array(word_ids[part])), pa.array(totals[part]), pa.array(rows[part])]
                yield pa.RecordBatch.from_arrays(columns, names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = Sums()
        for batch in batches:
            further = batch.schema.names[2:]
            types = [pa.string(), *[batch.schema.field(c).type for c in further]]
            names = ["tag", *further, "word", "total_count", "n_rows"]
            for start in range(0, batch.num_rows, texts_at_once):
                columns = [c.to_pylist() for c in batch.slice(start, texts_at_once).columns]
                for tags, text, *values in zip(*columns, strict=True):
                    found = count(text) if tags else {}
                    # Tags of an article with very many are added in parts.
                    step = max(1, entries_at_once // (len(found) + 1))
                    for i in range(0, len(tags or []), step):
                        sums.add([(tag, *values) for tag in tags[i : i + step]], found)
                        if sums.entries >= entries_at_once:
                            yield from sums.batches(types, names)
                            sums = Sums()
        if sums.entries:
            yield from sums.batches(types, names)

    return run
