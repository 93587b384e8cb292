"""Scalar and aggregate expressions shared by the models.

Each function takes and returns Spark SQL strings for use with ``selectExpr``, ``where`` or ``exprs``. All of them
compile to built-in expressions, and none depends on the session's time zone or ANSI mode.
"""

from loanloom.functions.dates import (
    BEGINNING_OF_TIME,
    END_OF_TIME,
    local_date,
    micros_between,
    month_start,
    parse_loose_date,
    to_utc,
    year_month,
)
from loanloom.functions.expressions import exprs, literal
from loanloom.functions.interest import DAYS_PER_YEAR, continuous_yield
from loanloom.functions.money import amount, pro_rata, ratio, sum_or_zero
from loanloom.functions.risk import (
    AGEING_BUCKETS,
    AGEING_LIMITS,
    HIGHEST_SCORE,
    LOWEST_SCORE,
    NPL_DAYS,
    PAR_DAYS,
    dpd_bucket,
)

__all__ = [
    "AGEING_BUCKETS",
    "AGEING_LIMITS",
    "BEGINNING_OF_TIME",
    "DAYS_PER_YEAR",
    "END_OF_TIME",
    "HIGHEST_SCORE",
    "LOWEST_SCORE",
    "NPL_DAYS",
    "PAR_DAYS",
    "amount",
    "continuous_yield",
    "dpd_bucket",
    "exprs",
    "literal",
    "local_date",
    "micros_between",
    "month_start",
    "parse_loose_date",
    "pro_rata",
    "ratio",
    "sum_or_zero",
    "to_utc",
    "year_month",
]
