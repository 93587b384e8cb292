"""Operators on date spans: rows whose values are valid from ``from_date`` through ``to_date``, inclusive.

A span represents one row per day. Operating on spans, and exploding them as late as possible or not at all,
avoids shuffling daily-grain tables.
"""

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame

from loanloom.functions import exprs, literal, month_start, sum_or_zero
from loanloom.operators.lineage import materialize
from loanloom.operators.sizing import repartition_for_write

_VALUE_COLUMNS = "* EXCEPT (from_date, to_date)"

# Number of daily rows, at a few hundred bytes each, that one task can sort in memory.
_DAYS_PER_TASK = 750_000

# A span is shuffled once for each period it overlaps. Longer periods make each task write smaller files.
_WEEKS_PER_PERIOD = 4


def explode_days(spans: DataFrame, date_col: str) -> DataFrame:
    """Explode spans to one row per day, with the date in column ``date_col``."""
    return spans.selectExpr(
        f"explode(sequence(from_date, to_date)) AS {date_col}", _VALUE_COLUMNS
    )


def explode_days_partitioned(spans: DataFrame, date_col: str, key: str) -> DataFrame:
    """Like ``explode_days``, but range-partitioned by ``key`` within each day, ready for a date-partitioned write.

    Spans are split into multi-week periods and shuffled before the explode, which moves far fewer rows. Spark can't
    estimate the exploded size, so the days are counted first and partitions are sized to sort in memory.
    Spans are exploded in ``key`` order, which makes the later sort cheap.
    """
    spans = materialize(spans, "spans")
    n_days = spans.selectExpr("sum(datediff(to_date, from_date) + 1)").first()[0] or 0
    period_days = 7 * _WEEKS_PER_PERIOD
    sort_cols = ["_week", key]
    first_week = f"date_sub(from_date, pmod(unix_date(from_date), {period_days}))"
    periods = spans.selectExpr(
        "*",
        f"explode(sequence({first_week}, to_date, INTERVAL {period_days} DAYS)) AS _week",
    )
    repartitioned = repartition_for_write(
        periods, sort_cols, n_days // _DAYS_PER_TASK + 1
    )
    return repartitioned.sortWithinPartitions(*sort_cols).selectExpr(
        f"explode(sequence(greatest(from_date, _week), least(to_date, date_add(_week, {period_days - 1})))) AS {date_col}",
        "* EXCEPT (from_date, to_date, _week)",
    )


def clip_to_day(spans: DataFrame, day: date) -> DataFrame:
    """Return the spans that contain ``day``, clipped to that day."""
    matching = spans.filter(f"{literal(day)} BETWEEN from_date AND to_date")
    return matching.selectExpr(
        _VALUE_COLUMNS, f"{literal(day)} AS from_date", f"{literal(day)} AS to_date"
    )


def split_by_month(spans: DataFrame) -> DataFrame:
    """Split spans at month boundaries and add a ``month`` column with the first day of the month."""
    months = spans.selectExpr(
        "*",
        f"explode(sequence({month_start('from_date')}, to_date, INTERVAL 1 MONTH)) AS month",
    )
    return months.selectExpr(
        _VALUE_COLUMNS,
        "greatest(from_date, month) AS from_date",
        "least(to_date, last_day(month)) AS to_date",
    )


def split_at_dates(spans: DataFrame, date_exprs: Sequence[str]) -> DataFrame:
    """Start a new span at each of the SQL expressions ``date_exprs``. Nulls and dates outside a span are ignored."""
    end_exclusive = "date_add(to_date, 1)"
    splits = ", ".join(
        f"least(greatest({date_expr}, from_date), {end_exclusive})"
        for date_expr in date_exprs
    )
    with_bounds = spans.selectExpr(
        _VALUE_COLUMNS,
        f"sort_array(array_distinct(array(from_date, {splits}, {end_exclusive}))) AS _edges",
    )
    segments = with_bounds.selectExpr(
        "*", "explode(sequence(1, size(_edges) - 1)) AS _piece"
    )
    return segments.selectExpr(
        "* EXCEPT (_edges, _piece)",
        "_edges[_piece - 1] AS from_date",
        "date_sub(_edges[_piece], 1) AS to_date",
    )


def sum_spans_by_day(
    spans: DataFrame, keys: Sequence[str], count_col: str, sums: Mapping[str, str]
) -> DataFrame:
    """Compute daily totals grouped by ``keys`` without exploding the spans.

    Each span emits a positive delta on its first day and a negative delta on the day after its last, and a running
    sum of the deltas gives the totals. Deltas are pre-aggregated to one row per group and day, so the calendar bounds
    the window size. Nulls count as 0. Sum only exact numeric types: floating-point deltas would not cancel out.

    Returns:
        Spans over which a group's totals are constant, with the number of input spans (at least one) in
        ``count_col``, and the ``sums``.
    """
    measures = {count_col: "1", **sums}
    projected = spans.selectExpr(
        *keys,
        "from_date",
        "to_date",
        *(f"{expr} AS {name}" for name, expr in measures.items()),
    )
    deltas = projected.selectExpr("*", "explode(array(true, false)) AS _opens").groupBy(
        *exprs(*keys, "IF(_opens, from_date, date_add(to_date, 1)) AS from_date")
    )
    net_deltas = deltas.agg(
        *exprs(*(f"{_net_change(name)} AS {name}" for name in measures))
    )
    window = f"PARTITION BY {', '.join(keys)} ORDER BY from_date"
    totals = net_deltas.selectExpr(
        *keys,
        "from_date",
        f"date_sub(lead(from_date) OVER ({window}), 1) AS to_date",
        *(
            f"sum({name}) OVER ({window} ROWS UNBOUNDED PRECEDING) AS {name}"
            for name in measures
        ),
    )
    return totals.filter(f"{count_col} > 0")


def _net_change(column: str) -> str:
    return sum_or_zero(
        f"IF(_opens, {column}, -{column})", where=f"{column} IS NOT NULL"
    )
