"""A plain-Python statement of the scores, used to check the Spark jobs.

It follows the definitions directly (per row, per tag, per word) with
Python's own literal parser, the re module and collections.Counter, and
shares no code with the library.
"""

from __future__ import annotations

import ast
import math
import re
from collections import Counter, defaultdict

APOSTROPHES = "‘’‚‛´ʻʹˈ′"
JAVA_SPACE = " \t\n\x0b\x0c\r"


def parse(raw):
    if raw is None:
        return None, None
    try:
        v = ast.literal_eval(raw)
    except Exception:
        return [], "malformed"
    if isinstance(v, (list, tuple)):
        out = []
        for x in v:
            if x is None:
                out.append(None)
            elif isinstance(x, bool):
                out.append("true" if x else "false")
            else:
                out.append(str(x))
        return out, ("list" if isinstance(v, list) else "tuple")
    return [], "not_list"


def clean(text):
    t = text.lower()
    for a in APOSTROPHES:
        t = t.replace(a, "'")
    t = "".join(c for c in t if ("a" <= c <= "z") or c == "'" or c in JAVA_SPACE)
    return re.sub("[" + re.escape(JAVA_SPACE) + "]+", " ", t)


def tokens(text, stops):
    c = clean(text)
    if c == " ":
        words = []
    else:
        words = c.rstrip(" ").split(" ")
    low = {s.lower() for s in stops}
    return [w for w in words if w.lower() not in low]


def score(rows, stops, vocab_size=262144):
    """rows: (article_id, text, tags_literal). Returns a dict of results."""
    prepared = []
    for aid, text, raw in rows:
        if text is None or raw is None:
            continue
        tags, _ = parse(raw)
        prepared.append((aid, text, tags))
    tagged = [(aid, t, None if t is None else t.lower()) for aid, _, tags in prepared for t in tags]
    n_docs = len(tagged)
    total = defaultdict(int)
    nrows = defaultdict(int)
    for aid, text, tags in prepared:
        tf = Counter(tokens(text, stops))
        for t in tags:
            f = None if t is None else t.lower()
            for w, c in tf.items():
                total[(f, w)] += c
                nrows[(f, w)] += 1
    corpus = defaultdict(int)
    df = defaultdict(int)
    for (f, w), c in total.items():
        corpus[w] += c
        df[w] += nrows[(f, w)]
    order = sorted(corpus, key=lambda w: (-corpus[w], w.encode("utf-8")))[:vocab_size]
    index = {w: i for i, w in enumerate(order)}
    idf = {w: math.log((n_docs + 1) / (df[w] + 1)) for w in index}
    stats = {k: (total[k], nrows[k]) for k in total if k[1] in index}
    tfidf = {
        k: total[k] / nrows[k] * idf[k[1]] for k in stats if idf[k[1]] > 0
    }

    def key_tag(t):
        return (t is None, "" if t is None else t)

    def rank(values, rounded):
        by_tag = defaultdict(list)
        for (t, w), v in values.items():
            by_tag[t].append((w, v))
        out = {}
        for t, lst in by_tag.items():
            lst.sort(key=lambda x: (-(round(x[1], 6) if rounded else x[1]), x[0].encode("utf-8")))
            for i, (w, _) in enumerate(lst, 1):
                out[(t, w)] = i
        return out

    count_rank = rank({k: v[0] for k, v in stats.items()}, False)
    tfidf_rank = rank(tfidf, True)
    dist = Counter(t for _, t, _ in tagged)
    return {
        "prepared": prepared,
        "tagged": tagged,
        "n_docs": n_docs,
        "vocabulary": {w: (index[w], corpus[w]) for w in index},
        "df": {w: df[w] for w in index},
        "idf": idf,
        "stats": stats,
        "tfidf": tfidf,
        "count_rank": count_rank,
        "tfidf_rank": tfidf_rank,
        "distribution": dist,
    }
