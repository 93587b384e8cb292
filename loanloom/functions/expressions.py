"""Bridges between Python values, SQL text and columns."""

from datetime import date, datetime
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql.functions import expr


def exprs(*texts: str) -> list[Column]:
    """Columns from SQL text, for the DataFrame methods that have no ``selectExpr`` form."""
    return [expr(text) for text in texts]


def literal(value: str | bool | int | float | Decimal | date | datetime | None) -> str:
    """A Python value as a typed SQL literal. A datetime becomes a timestamp without zone."""
    match value:
        case None:
            return "NULL"
        case str():
            return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
        case datetime():
            return f"TIMESTAMP_NTZ'{value.isoformat(' ')}'"
        case date():
            return f"DATE'{value.isoformat()}'"
        case Decimal():
            return f"{value:f}BD"
        case float():
            return f"CAST('{value}' AS DOUBLE)"
        case int():
            return str(value)
    raise TypeError(f"no SQL literal for {value!r}")
