"""URL filter: host and path rules first, then a weighted vocabulary.

The vocabulary has strict terms, one of which rejects a URL wherever it stands, and soft
terms, which reject it once several different ones occur in host and path. An Aho-Corasick automaton
finds all terms in one pass; a hit counts only between characters that are
neither ASCII letters nor digits, so "ass" does not match in "glass".
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from urllib.parse import unquote

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# One of these in a host, path, query string or fragment rejects the URL.
STRICT_TERMS = (
    "camgirl", "camgirls", "casino", "casinos", "cialis", "escort", "escorts", "hentai", "malware",
    "porn", "porno", "phishing", "sex", "spam", "viagra", "warez", "xxx",
)
# These reject the URL once MIN_SOFT_TERMS different ones occur in host and path.
SOFT_TERMS = (
    "ad", "ads", "adult", "bet", "bets", "betting", "bonus", "buy", "cheap", "click", "cracked", "dating",
    "deal", "deals", "discount", "farm", "free", "gambling", "hot", "jackpot", "keygen", "loan", "loans",
    "nude", "pharmacy", "pill", "pills", "poker", "promo", "slots", "torrent", "track", "tracker",
    "tracking", "win", "winner", "x",
)
MIN_SOFT_TERMS = 2

# (verdict, host, path prefix); a rule covers the host and all its subdomains.
HOST_RULES = (
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
)

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_host(url: Column) -> Column:
    """After the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased; else empty."""
    rest = F.regexp_extract(url, r"^(?s:.*?)://([^/?#]*)", 1)
    return F.coalesce(F.translate(rest, _UPPER, _LOWER), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host, up to ``?``, ``#`` or the end; empty where there is no ``://``."""
    return F.coalesce(F.regexp_extract(url, r"^(?s:.*?)://[^/?#]*([^?#]*)", 1), F.lit(""))


def url_rest(url: Column) -> Column:
    """Query string and fragment, with the sign in front; empty where there is no ``://``."""
    return F.coalesce(F.regexp_extract(url, r"^(?s:.*?)://[^?#]*((?s:.*))", 1), F.lit(""))


def _vocabulary_hits(strict: Sequence[str], soft: Sequence[str]):
    @F.pandas_udf("strict_terms int, soft_terms int")
    def hits(addresses: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        import ahocorasick

        words = ahocorasick.Automaton()
        for kind, terms in enumerate((soft, strict)):
            for term in terms:
                words.add_word(term, (kind, term))
        words.make_automaton()

        def bounded(text: str, start: int, end: int) -> bool:
            around = text[max(0, start - 1) : start] + text[end : end + 1]
            return not any(c.isascii() and c.isalnum() for c in around)

        for series, rests in addresses:
            rows = []
            for address, rest in zip(series, rests, strict=True):
                address = unquote(address).lower()
                text = address + unquote(rest).lower()
                found = {
                    (strict, term)
                    for end, (strict, term) in words.iter(text)
                    if (strict or end < len(address)) and bounded(text, end + 1 - len(term), end + 1)
                }
                n_strict = sum(kind for kind, _ in found)
                rows.append((n_strict, len(found) - n_strict))
            yield pd.DataFrame(rows, columns=["strict_terms", "soft_terms"])

    return hits


def judge_urls(
    pages: DataFrame,
    rules: Sequence[tuple[str, str, str]] = HOST_RULES,
    strict: Sequence[str] = STRICT_TERMS,
    soft: Sequence[str] = SOFT_TERMS,
    min_soft: int = MIN_SOFT_TERMS,
) -> DataFrame:
    """``page_id, host, path, rule, verdict, strict_terms, soft_terms`` for every row of ``pages``.

    The longest fitting rule decides (``rule`` is its host and path prefix). Without one,
    the vocabulary decides: ``block`` on one strict term anywhere behind ``://`` or on
    ``min_soft`` different soft terms in host and path, else ``allow``. A null URL, or one without ``://``, has an
    empty host and path, fits no rule and is allowed. Repeated rows are judged each by itself;
    other columns of ``pages`` are not read.
    """
    url = F.col("url")
    parts = pages.select("page_id", url_host(url).alias("host"), url_path(url).alias("path"), url_rest(url).alias("_rest"))
    terms = _vocabulary_hits(strict, soft)(F.concat("host", "path"), F.col("_rest"))
    judged = parts.withColumn("_terms", terms).select("*", "_terms.strict_terms", "_terms.soft_terms")
    longest_first = sorted(rules, key=lambda r: -len(r[1] + r[2]))

    def fits(host: str, prefix: str) -> Column:
        return ((F.col("host") == host) | F.col("host").endswith("." + host)) & F.col("path").startswith(prefix)

    def first_fitting(value) -> Column:
        return F.coalesce(*[F.when(fits(r[1], r[2]), F.lit(value(r))) for r in longest_first], F.lit(None).cast("string"))

    by_terms = F.when((F.col("strict_terms") > 0) | (F.col("soft_terms") >= min_soft), "block").otherwise("allow")
    return judged.select(
        "page_id",
        "host",
        "path",
        first_fitting(lambda r: r[1] + r[2]).alias("rule"),
        F.coalesce(first_fitting(lambda r: r[0]), by_terms).alias("verdict"),
        "strict_terms",
        "soft_terms",
    )
