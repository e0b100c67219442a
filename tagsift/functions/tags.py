"""Parse tag list literals.

Scrapers deliver an article's tags as the text of a Python list literal,
such as ``['Remote Work', 'AI']``, with the defects real exports have:
tuples, trailing commas, ``None`` elements, escapes such as ``\\xa0``,
truncated or junk-suffixed literals. The meaning of such a string is what
Python's own literal evaluator gives, so parsing runs Python's ``ast``
module inside an Arrow-batched pandas UDF over the (short) tags column only.
Every batch parses each distinct literal once, which matters because the
same tag lists recur across many articles.

Outcome of a literal (the ``status`` field):

- ``list``      a list literal; its elements, ``None`` giving a null element
- ``tuple``     a tuple literal; handled like a list
- ``not_list``  a valid literal of another kind (string, number, dict, ...)
- ``malformed`` not a valid Python literal

Lists and tuples give their elements; every other outcome gives an empty
array. Non-string elements are rendered as Spark renders them when a Python
object lands in a string column (``True`` becomes ``true``).
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

PARSED_TAGS = T.StructType(
    [
        T.StructField("tags", T.ArrayType(T.StringType(), containsNull=True), True),
        T.StructField("status", T.StringType(), True),
    ]
)

LIST, TUPLE, NOT_LIST, MALFORMED = "list", "tuple", "not_list", "malformed"


def _make_parser():
    """Build the literal parser as a closure.

    A closure is shipped to executors by value, so the tasks need nothing
    but the Python standard library and pandas installed.
    """
    import ast

    def element_text(v):
        if v is None:
            return None
        if isinstance(v, bool):
            return "true" if v else "false"
        # An escaped surrogate pair is one character; a lone half has no text form and is replaced.
        return str(v).encode("utf-16", "surrogatepass").decode("utf-16", "replace")

    def parse(text):
        try:
            value = ast.literal_eval(text)
        except (SyntaxError, ValueError, TypeError, MemoryError, RecursionError):
            return [], MALFORMED
        if isinstance(value, list):
            return [element_text(v) for v in value], LIST
        if isinstance(value, tuple):
            return [element_text(v) for v in value], TUPLE
        return [], NOT_LIST

    def parse_batch(raw: pd.Series) -> pd.DataFrame:
        cache = {}
        tags = []
        status = []
        for text in raw:
            if text is None:
                tags.append(None)
                status.append(None)
                continue
            parsed = cache.get(text)
            if parsed is None:
                parsed = parse(text)
                cache[text] = parsed
            tags.append(parsed[0])
            status.append(parsed[1])
        return pd.DataFrame({"tags": tags, "status": status})

    return parse, parse_batch


parse_literal, _parse_frame = _make_parser()
_parse_batch = F.pandas_udf(_parse_frame, PARSED_TAGS)


def parse_tags(col: Column) -> Column:
    """Parse a tags literal column into ``struct<tags: array<string>, status: string>``.

    A null literal gives null fields.
    """
    return _parse_batch(col)
