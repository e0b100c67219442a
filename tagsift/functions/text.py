"""Column functions that turn raw article text into scored words.

Each function maps a Column to a Column and uses only built-in Spark
expressions, so the whole cleaning chain stays inside whole-stage codegen.
Cleaning is defined as the steps in this order: lower-case, map apostrophe
variants, delete everything but a-z, the apostrophe and whitespace, collapse
whitespace. Changing that order changes the result (deleting characters
before collapsing whitespace is what turns ``well-being`` into
``wellbeing``). :func:`clean_text` computes the same result in a cheaper
order, and the tests check that equality.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Code points read as an apostrophe before punctuation is stripped:
# left and right single quotation marks, single low-9 quotation mark,
# single high-reversed-9 quotation mark, acute accent, modifier letter
# turned comma, modifier letter prime, modifier letter vertical line, prime.
APOSTROPHE_VARIANTS = "‘’‚‛´ʻʹˈ′"

# Everything except ASCII lower-case letters, the apostrophe and Java's
# whitespace class (space, tab, LF, VT, FF, CR) is deleted.
_NOT_WORD_CHAR = r"[^a-z\s']"
_WHITESPACE_RUN = r"\s+"

# The two characters outside ASCII whose Unicode lower case holds an ASCII
# letter: LATIN CAPITAL LETTER I WITH DOT ABOVE (lower case ``i`` plus a
# combining dot, which is then deleted) and KELVIN SIGN (lower case ``k``).
# Mapping them to ``I`` and ``K`` before lower-casing keeps those letters.
_CAPITALS_TO_ASCII = {"\u0130": "I", "\u212a": "K"}

# Java's whitespace class ``\s``: space, tab, LF, VT, FF, CR.
JAVA_WHITESPACE = " \t\n\x0b\x0c\r"

# The ASCII characters cleaning deletes (69 of them): every ASCII character
# except letters, the apostrophe and whitespace, built by that rule.
_ASCII_DELETED = "".join(
    chr(c) for c in range(128) if not (chr(c).isalpha() or chr(c) in "'" + JAVA_WHITESPACE)
)
_NON_ASCII_RUN = "[^\\x00-\\x7F]+"


def fold_text(col: Column) -> Column:
    """Lower-case text (Unicode lower case)."""
    return F.lower(col)


def fold_tag(col: Column) -> Column:
    """Lower-case a tag; blanks and every other character are kept."""
    return F.lower(col)


def normalize_apostrophes(col: Column) -> Column:
    """Map the typographic apostrophe variants to ``'``."""
    return F.translate(col, APOSTROPHE_VARIANTS, "'" * len(APOSTROPHE_VARIANTS))


def strip_non_letters(col: Column) -> Column:
    """Delete (not replace) every character that is not a-z, ``'`` or whitespace.

    Expects lower-cased input. Accented letters, digits, punctuation and
    no-break spaces vanish, so ``café`` becomes ``caf`` and ``a\\u00a0b``
    becomes ``ab``.
    """
    return F.regexp_replace(col, _NOT_WORD_CHAR, "")


def collapse_whitespace(col: Column) -> Column:
    """Replace each whitespace run by one space; nothing is trimmed."""
    return F.regexp_replace(col, _WHITESPACE_RUN, " ")


def clean_text(col: Column) -> Column:
    """Lower-case, normalise apostrophes, strip non-letters, collapse spaces.

    Gives exactly ``collapse_whitespace(strip_non_letters(
    normalize_apostrophes(fold_text(col))))``, computed in a cheaper order.
    One ``translate`` pass maps the apostrophe variants and the two capitals
    above to ASCII and deletes every other ASCII character that is not kept;
    a regular expression then deletes the remaining non-ASCII runs, which
    are rare, so it replaces little. What remains is ASCII, so lower-casing
    takes Spark's byte-wise path instead of decoding every text into a Java
    string. A single regular expression deleting every unkept run costs
    about five times as much, because punctuation makes its matches frequent.
    """
    caps = "".join(_CAPITALS_TO_ASCII)
    src = APOSTROPHE_VARIANTS + caps + _ASCII_DELETED
    dst = "'" * len(APOSTROPHE_VARIANTS) + "".join(_CAPITALS_TO_ASCII.values())
    ascii_only = F.regexp_replace(F.translate(col, src, dst), _NON_ASCII_RUN, "")
    return collapse_whitespace(fold_text(ascii_only))


def tokenize(cleaned: Column) -> Column:
    """Split cleaned text into words.

    A text that is exactly one space has no words. Otherwise trailing spaces
    are dropped and the text is split at each space, so a leading space
    yields an empty first word and an empty text yields one empty word. This
    is what Spark ML's ``Tokenizer`` does on cleaned text.

    ``cleaned`` appears twice in the result, so pass a column reference,
    not the cleaning expression itself, or the text is cleaned twice.
    """
    return F.when(cleaned == F.lit(" "), F.array().cast("array<string>")).otherwise(
        F.split(F.rtrim(cleaned), " ", -1)
    )


def run_starts(sorted_words: Column) -> Column:
    """Positions where a new word starts in a sorted word array.

    ``sorted_words`` must be a column reference, not an expression: the
    lambda reads it once per element.
    """
    starts = F.filter(
        F.sequence(F.lit(0), F.size(sorted_words) - 1),
        lambda i: (i == 0) | (F.get(sorted_words, i) != F.get(sorted_words, i - 1)),
    )
    return F.when(F.size(sorted_words) > 0, starts).otherwise(F.array().cast("array<int>"))


def run_lengths(sorted_words: Column, starts: Column) -> Column:
    """``array<struct<word, tf>>`` from a sorted array and its run starts."""
    n = F.size(sorted_words)
    d = F.size(starts)
    runs = F.transform(
        F.sequence(F.lit(0), d - 1),
        lambda j: F.struct(
            F.get(sorted_words, F.get(starts, j)).alias("word"),
            (F.when(j + 1 < d, F.get(starts, j + 1)).otherwise(n) - F.get(starts, j))
            .cast("bigint")
            .alias("tf"),
        ),
    )
    return F.when(n > 0, runs).otherwise(F.array().cast("array<struct<word:string,tf:bigint>>"))
