"""Entry points that build all or part of the warehouse and report what was written."""

from datetime import date
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from loanloom.functions import exprs
from loanloom.operators.unions import union_all
from loanloom.params import Params
from loanloom.plans.catalog import CORE_TABLES, MODELS, STAGED_SOURCES
from loanloom.plans.warehouse import Warehouse
from loanloom.quality.checks import ERROR

FACTS = tuple(name for name in CORE_TABLES if name.startswith("fact_"))

# 2025 year-end close for a business unit in UTC+8, with a higher tolerance to ignore immaterial arrears.
YEAR_END_2025 = Params(
    as_of=date(2025, 12, 31), utc_offset_hours=8, tolerance=Decimal(100)
)
