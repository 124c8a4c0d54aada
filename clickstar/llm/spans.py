"""Positions of regular-expression matches as built-in column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from clickstar.llm.common import let

SPAN = "array<struct<start:int,end:int,value:string>>"


def powers_of_two(most: Column) -> Column:
    """1, 2, 4, ... up to ``most``, and 1 at least."""
    last = F.floor(F.log2(F.greatest(most, F.lit(1)).cast("double"))).cast("int")
    return F.transform(F.sequence(F.lit(0), last), lambda k: F.pow(F.lit(2.0), k).cast("int"))


def running_totals(numbers: Column) -> Column:
    """Sum of each number of an array and all before it.

    Each pass adds the sum that stands 1, 2, 4, ... places before, so an array of n
    numbers takes log n passes.
    """
    def add(sums: Column, step: Column) -> Column:
        return F.transform(sums, lambda x, i: x + F.when(i >= step, F.get(sums, i - step)).otherwise(F.lit(0)))
    return F.aggregate(powers_of_two(F.size(numbers)), numbers, add)


def match_spans(text: Column, pattern: str, value_group: int = 0) -> Column:
    """Leftmost non-overlapping matches as (start, end, value), in code points, end exclusive.

    The pieces between the matches and the matches themselves tell the positions.
    ``value`` is the text of ``value_group``.  Texts without a match cost one search.
    """
    def pieces(group: int) -> Column:
        return F.regexp_extract_all(text, F.lit(pattern), F.lit(group))

    # The piece after the last match has no match of its own.
    parts = F.filter(F.arrays_zip(F.split(text, pattern, -1).alias("gap"), pieces(0).alias("match"),
                                  pieces(value_group).alias("value")), lambda p: p["match"].isNotNull())

    def placed(parts: Column) -> Column:
        ends = running_totals(F.transform(parts, lambda p: F.char_length(p["gap"]) + F.char_length(p["match"])))
        return let(ends, lambda ends: F.transform(parts, lambda p, i: F.struct(
            (F.get(ends, i) - F.char_length(p["match"])).alias("start"), F.get(ends, i).alias("end"), p["value"].alias("value"))))
    return F.when(F.rlike(text, F.lit(pattern)), let(parts, placed).cast(SPAN)).otherwise(F.array().cast(SPAN))


def overlaps(spans: Column, other: Column) -> Column:
    """Whether ``other`` overlaps one of ``spans``, which are in order and apart from each other."""
    def further(n: Column, step: Column) -> Column:
        return F.when(F.get(spans, n + step - 1)["end"] <= other["start"], n + step).otherwise(n)
    over = F.aggregate(F.reverse(powers_of_two(F.size(spans))), F.lit(0), further)
    return F.coalesce(F.get(spans, over)["start"] < other["end"], F.lit(False))
