"""Positions of regular-expression matches, with DataFrame functions only.

Spark's regular-expression functions return matched text but no positions. The
pieces between the matches and the matches themselves, both in text order,
give them: each match starts where the pieces and matches before it end. Running
sums find all starts of a text together, so texts may hold any number of matches.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# kind and rank name the pattern; before is the text in front of the match.
SPAN = "struct<rank:int,start:int,stop:int,kind:string,value:string,before:string>"
NO_SPANS = f"array<{SPAN}>"


def named(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once however often ``use`` reads it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def running(numbers: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """For each element of an array, all elements up to it combined, by a sum or a maximum for example.

    Every pass adds what lies twice as far back as the pass before, so n elements take n log n steps.
    """

    def further(done: Column, step: Column) -> Column:
        return F.transform(done, lambda x, i: F.when(i >= step, combine(x, F.get(done, i - step))).otherwise(x))

    def passes(elements: Column) -> Column:
        count = F.ceil(F.log2(F.greatest(F.size(elements), F.lit(1)))).cast("int")
        distances = F.transform(F.array_repeat(F.lit(1), count), lambda one, i: F.pow(F.lit(2), i).cast("int"))
        return F.aggregate(distances, elements, further)

    return named(numbers, passes)


def match_spans(text: Column, pattern: str, kind: str, rank: int = 0, context: int = 0) -> Column:
    """Leftmost non-overlapping matches of ``pattern``, as an array of ``SPAN`` in text order.

    Offsets count code points from 0, ``stop`` exclusive. ``context`` characters in front of
    each match are kept. The pattern must not match an empty string. Null and empty texts have no spans.
    """
    pieces = F.arrays_zip(
        F.split(text, pattern, -1).alias("between"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("value")
    )
    length = lambda value: F.char_length(F.coalesce(value, F.lit("")))

    def span(piece: Column, stop: Column) -> Column:
        return F.struct(
            F.lit(rank).alias("rank"),
            (stop - length(piece["value"])).alias("start"),
            stop.alias("stop"),
            F.lit(kind).alias("kind"),
            piece["value"].alias("value"),
            F.right(piece["between"], F.lit(context)).alias("before"),
        )

    def located(found: Column) -> Column:
        stops = running(F.transform(found, lambda p: F.char_length(p["between"]) + length(p["value"])), lambda a, b: a + b)
        # The last piece is what follows the last match.
        return F.filter(F.zip_with(found, stops, span), lambda s: s["value"].isNotNull())

    return F.when(text.rlike(pattern), named(pieces, located).cast(NO_SPANS)).otherwise(F.array().cast(NO_SPANS))


def span_list(spans: Column) -> Column:
    """``kind:start:stop`` of each span, comma-joined in the array's order."""
    return F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["stop"].cast("string"))), ","
    )


def count_kind(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")
