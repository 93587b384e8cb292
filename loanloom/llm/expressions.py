"""Column expressions for arrays. A span is a zero-based, half-open range ``(start, end)`` of words or bytes."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_position,
    coalesce,
    get,
    lit,
    sort_array,
    struct,
    zip_with,
)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once per row. Inlined in a lambda, it would run once per element."""
    return aggregate(array(), value, lambda acc, _: acc, lambda acc: body(acc))


def common_prefix_length(left: Column | str, right: Column | str) -> Column:
    """Return the length of the longest common prefix of two arrays."""
    matches = zip_with(left, right, lambda x, y: x.eqNullSafe(y))
    return array_position(array_append(matches, False), False) - 1


def total_length(spans: Column | str) -> Column:
    """Return the total length of non-overlapping spans."""
    return aggregate(
        spans, lit(0).cast("long"), lambda acc, x: acc + x["end"] - x["start"]
    )


def span(start: Column, end: Column) -> Column:
    """Build a span struct from ``start`` (inclusive) to ``end`` (exclusive)."""
    return struct(start.alias("start"), end.alias("end"))


def merge_spans(spans: Column) -> Column:
    """Merge overlapping or adjacent spans.

    Starts and ends are sorted independently. There is a gap wherever a start exceeds the previous end.
    """

    def merge_sorted(starts: Column, ends: Column) -> Column:
        merged_starts = F.filter(
            starts, lambda start, i: coalesce(start > get(ends, i - 1), lit(True))
        )
        merged_ends = F.filter(
            ends, lambda end, i: coalesce(get(starts, i + 1) > end, lit(True))
        )
        return zip_with(merged_starts, merged_ends, span)

    return let(
        sort_array(spans["start"]),
        lambda starts: let(sort_array(spans["end"]), partial(merge_sorted, starts)),
    )
