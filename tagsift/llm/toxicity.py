"""Toxicity score from a weighted lexicon.

Texts are folded first: look-alike letters of other alphabets and digits or signs
that stand for letters become the letters they imitate. An Aho-Corasick automaton
then finds all lexicon terms that begin a word, leaving out those inside exception
phrases. The weights found, normalised by the text's length, give the score.

The lexicon starts from a short list of insults. Labelled rows, where there are any,
add the words and word beginnings that mark toxic texts, in any language, and
set how weights translate into a score.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Insults, each as a whole word, with the weight they have before anything is learned.
INSULTS = (
    "asshole", "bastard", "bitch", "clown", "cretin", "cunt", "dickhead", "disgusting", "dumbass", "fucker",
    "idiot", "imbecile", "loser", "moron", "pathetic", "prick", "retard", "scum", "scumbag", "slut", "stupid",
    "trash", "vermin", "whore", "worthless",
)
INSULT_WEIGHT = 4.0
# Phrases in which a term is harmless.
EXCEPTIONS = ("class clown", "clown fish", "stupid question", "trash bag", "trash bin", "trash can", "white trash bag")

# Letters of other alphabets, digits and signs, and the Latin letters they stand for.
LOOKALIKES = dict(zip("аеорсухіјѕкмтнвԁɡοαερτνικ", "aeopcyxijskmthbdgoaeptvik", strict=True))
SUBSTITUTES = dict(zip("013457@$!", "oieastasi", strict=True))

# At most about this many labelled rows are learned from.
TRAINING_ROWS = 10_000
# A learned term occurs in so many toxic texts at least, and is so many times (e-fold) likelier there.
MIN_TOXIC_TEXTS = 6
MIN_LOG_ODDS = 3.0
MAX_TERMS = 5_000
# Lengths of the word beginnings that can become terms.
STEMS = (4, 5, 6)
# A hit counts in full in a text of this many characters or fewer.
FULL_WEIGHT_CHARS = 2_000


@dataclass(frozen=True)
class Lexicon:
    """Terms with weights, and the coefficients that turn findings into a score.

    A term ending in a space is a whole word, any other term the beginning of one.
    """

    weights: dict[str, float]
    coefficients: tuple[float, float, float] = (-2.5, 1.5, 0.5)


SEED = Lexicon({f"{word} ": INSULT_WEIGHT for word in INSULTS})


def fold(text: str) -> str:
    """Lower case, look-alikes resolved, every other non-letter a space, and a space at either end."""
    return " " + text.lower().translate(_FOLDING) + " "


class _Folding(dict):
    def __missing__(self, code: int) -> str:
        c = chr(code)
        self[code] = c if c.isalpha() else " "
        return self[code]


_FOLDING = _Folding({ord(k): v for k, v in {**LOOKALIKES, **SUBSTITUTES}.items()})


def _features(lexicon: Lexicon, texts: pd.Series) -> np.ndarray:
    """Per text: 1, the weight found by its length, and how many different terms it has (log)."""
    import ahocorasick

    words = ahocorasick.Automaton()
    for term, weight in lexicon.weights.items():
        words.add_word(" " + term, (len(term) + 1, weight, False))
    for phrase in EXCEPTIONS:
        words.add_word(f" {phrase} ", (len(phrase) + 2, 0.0, True))
    words.make_automaton()
    rows = np.ones((len(texts), 3))
    for i, text in enumerate(texts):
        text = fold(text or "")
        hits = [(end - size + 1, end, weight, harmless) for end, (size, weight, harmless) in words.iter(text)]
        harmless = [(start, end) for start, end, _, free in hits if free]
        found = {}
        for start, end, weight, free in hits:
            if not free and not any(a <= start and end <= b for a, b in harmless):
                found[start] = max(weight, found.get(start, 0.0))
        total = sum(found.values())
        rows[i, 1:] = math.log1p(total * min(1.0, (FULL_WEIGHT_CHARS / len(text)) ** 0.5)), math.log1p(len(found))
    return rows


def _scores(features: np.ndarray, coefficients: tuple[float, ...]) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(features @ np.array(coefficients), -30, 30)))


def learnable(doc_id: Column) -> Column:
    """Whether a row's label may be learned from; the other fifth is held out."""
    return F.crc32(doc_id.cast("string")) % 5 != 0


def _fit_coefficients(x: np.ndarray, y: np.ndarray) -> tuple[float, ...]:
    """Logistic regression with a small penalty, by Newton's method."""
    beta, penalty = np.zeros(x.shape[1]), np.diag([1e-3, 0.05, 0.05])
    for _ in range(30):
        p = _scores(x, tuple(beta))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + penalty, x.T @ (y - p) - penalty @ beta)
        beta += step
        if np.abs(step).max() < 1e-6:
            break
    return tuple(float(b) for b in beta)


def _without_short_stems(terms: list) -> dict[str, float]:
    """Weights by term, without word beginnings that hardly occur outside one longer term.

    So "path" is no term because "pathetic" marks toxic texts.
    """
    kept, within = {}, Counter()
    for row in sorted(terms, key=lambda r: (-len(r["term"]), r["term"])):
        term = row["term"]
        if row["toxic"] > 1.1 * within[term]:
            kept[term] = row["odds"]
        for k in STEMS:
            if len(term) > k:
                within[term[:k]] = max(within[term[:k]], row["toxic"])
    return kept


def learn_lexicon(docs: DataFrame, labels: DataFrame, max_rows: int = TRAINING_ROWS) -> Lexicon:
    """A lexicon learned from labelled documents outside the held-out fifth.

    At most about ``max_rows`` of them are read, drawn evenly by a hash of their ids; of equal
    texts one counts. Without both toxic and other rows the seed lexicon is returned.
    """
    known = labels.where(learnable(F.col("doc_id")) & F.col("toxic").isNotNull()).select("doc_id", "toxic")
    n = known.count()
    if not n:
        return SEED
    share = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) / 1_000_000
    sample = F.broadcast(known.where(share < max_rows / n))  # about max_rows pairs of numbers
    texts = (
        docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
        .join(sample, "doc_id")
        .groupBy(F.xxhash64("text").alias("copy"))
        .agg(F.min_by("text", "doc_id").alias("text"), F.max("toxic").alias("toxic"))
        .select("toxic", "text")
        .persist()
    )

    def count_terms(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts: tuple[Counter, Counter] = (Counter(), Counter())
        for batch in batches:
            for toxic, text in batch.itertuples(index=False, name=None):
                words = set(fold(text).split())
                counts[toxic].update({f"{w} " for w in words} | {w[:k] for w in words for k in STEMS if len(w) > k})
        terms = list(counts[0].keys() | counts[1].keys())
        yield pd.DataFrame({"term": terms, "clean": [counts[0][t] for t in terms], "toxic": [counts[1][t] for t in terms]})

    sizes = dict(texts.groupBy("toxic").count().collect())
    toxic, clean = sizes.get(1, 0), sizes.get(0, 0)
    if not toxic or not clean:
        texts.unpersist()
        return SEED
    odds = F.log((F.col("toxic") + 0.5) / (toxic + 1)) - F.log((F.col("clean") + 0.5) / (clean + 1))
    terms = (
        texts.mapInPandas(count_terms, "term string, clean long, toxic long")
        .groupBy("term")
        .agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
        .where(F.col("toxic") >= MIN_TOXIC_TEXTS)
        .select("term", "toxic", odds.alias("odds"))
        .where(F.col("odds") >= MIN_LOG_ODDS)
        .orderBy(F.desc("toxic"), "term")
        .limit(MAX_TERMS)
        .collect()
    )
    found = Lexicon({**SEED.weights, **_without_short_stems(terms)})

    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            x = _features(found, batch["text"])
            yield pd.DataFrame({"weight": x[:, 1], "terms": x[:, 2], "toxic": batch["toxic"]})

    rows = texts.mapInPandas(measure, "weight double, terms double, toxic int").toPandas().sort_values(["weight", "terms", "toxic"])
    texts.unpersist()
    x = np.column_stack([np.ones(len(rows)), rows["weight"], rows["terms"]])
    return Lexicon(found.weights, _fit_coefficients(x, rows["toxic"].to_numpy(float)))


def toxicity(lexicon: Lexicon = SEED):
    """A column function from texts to scores between 0 and 1."""

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(_scores(_features(lexicon, texts), lexicon.coefficients))

    return score


def score_toxicity(docs: DataFrame, lexicon: Lexicon = SEED) -> DataFrame:
    """``doc_id, held_out, score, predicted`` for every row of ``docs``.

    ``score`` lies in 0 to 1, ``predicted`` is 1 from 0.5 on, and ``held_out`` marks the rows whose labels
    are never learned from. Null and empty texts score as texts without any term. Repeated rows
    are scored each by itself; an empty table gives no rows.
    """

    scored = docs.select("doc_id", toxicity(lexicon)("text").alias("score"))
    return scored.select(
        "doc_id",
        (~learnable(F.col("doc_id"))).alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
    )
