"""Exact monetary arithmetic. Individual amounts are DECIMAL(28, 6) and totals are DECIMAL(38, 6)."""

_INTEGER_DECIMAL_TYPE = "DECIMAL(32, 0)"


def amount(value: str) -> str:
    """Round a raw number half up to six decimal places, returning null if it is non-finite or overflows."""
    return f"try_cast({value} AS DECIMAL(28, 6))"


def sum_or_zero(value: str, where: str | None = None) -> str:
    """Sum ``value`` with an optional filter, returning 0 instead of null when there are no values."""
    return (
        f"coalesce(sum({value}) FILTER (WHERE {where}), 0)"
        if where
        else f"coalesce(sum({value}), 0)"
    )


def ratio(numerator: str, denominator: str) -> str:
    """Divide in double precision, returning null unless the denominator is positive."""
    return f"IF({denominator} > 0, CAST({numerator} AS DOUBLE) / CAST({denominator} AS DOUBLE), NULL)"


def pro_rata(share: str, value: str, total: str) -> str:
    """Compute ``share * value / total``, rounded half up once to six decimal places, for ``0 < share <= total``.

    Spark rounds the product of two high-precision decimals, and rounding again after the division can be off by
    one in the last digit. Scaling ``share`` and ``total`` to integer micro-units keeps the product exact. Falls
    back to long division if the product overflows 38 digits.
    """
    numerator = _to_micro_units(share)
    denominator = _to_micro_units(total)
    quotient = f"try_multiply({numerator}, {value}) / {denominator}"
    safe_quotient = (
        f"coalesce({quotient}, {_long_division(numerator, value, denominator)})"
    )
    return f"CAST(IF({share} = {total}, {value}, {safe_quotient}) AS DECIMAL(38, 6))"


def _to_micro_units(value: str) -> str:
    return f"CAST(CAST({value} AS DECIMAL(28, 6)) * 1000000 AS DECIMAL(28, 0))"


def _long_division(numerator: str, multiplier: str, denominator: str) -> str:
    """Compute ``numerator * multiplier / denominator`` digit by digit, so no intermediate value exceeds 32 digits."""
    partial_dividend = (
        f"(so_far.rest * 10 + {numerator} * CAST(digit AS DECIMAL(1, 0)))"
    )
    return f"""aggregate(
        split(CAST(abs({_to_micro_units(multiplier)}) AS STRING), ''),
        struct(CAST(0 AS {_INTEGER_DECIMAL_TYPE}) AS units, CAST(0 AS {_INTEGER_DECIMAL_TYPE}) AS rest),
        (so_far, digit) -> struct(
            CAST(so_far.units * 10 + {partial_dividend} DIV {denominator} AS {_INTEGER_DECIMAL_TYPE}) AS units,
            CAST(mod({partial_dividend}, {denominator}) AS {_INTEGER_DECIMAL_TYPE}) AS rest),
        done -> CAST(done.units + IF(done.rest * 2 >= {denominator}, 1, 0) AS DECIMAL(29, 0))
            * IF({multiplier} < 0, -0.000001, 0.000001))"""
