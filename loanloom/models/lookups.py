"""Small lookup dimensions. Each has an unknown member so that joins don't drop fact rows."""

from pyspark.sql import DataFrame, SparkSession

from loanloom.functions import literal, month_start, year_month
from loanloom.params import Params

UNKNOWN = "UNKNOWN"
DIRECT = "DIRECT"

# Loan lifecycle stages, in order. The status map translates source system statuses to these stages.
STAGES = (
    "requested",
    "approved",
    "rejected",
    "cancelled",
    "funding",
    "disbursed",
    "repaid",
    "written_off",
)

_DEFAULT_RANK = 99


def upsert_static_members(
    dimension: DataFrame, key_column: str, *members: dict
) -> DataFrame:
    """Upsert static rows into a dimension by key. Columns omitted from a member are set to null."""
    values_sql = ", ".join(
        "("
        + ", ".join(
            f"CAST({literal(member.get(name))} AS {dtype})"
            for name, dtype in dimension.dtypes
        )
        + ")"
        for member in members
    )
    reserved_keys = ", ".join(literal(member[key_column]) for member in members)
    unchanged_rows = dimension.filter(
        f"{key_column} IS NULL OR {key_column} NOT IN ({reserved_keys})"
    )
    return unchanged_rows.union(dimension.sparkSession.sql(f"VALUES {values_sql}"))


def dim_date(spark: SparkSession, params: Params) -> DataFrame:
    """Build the date dimension, with one row per calendar day."""
    days = spark.sql(
        f"SELECT explode(sequence({literal(params.calendar_start)}, {literal(params.calendar_end)}))"
    )
    return days.toDF("date_day").selectExpr(
        "date_day",
        "year(date_day) AS year_no",
        "month(date_day) AS month_no",
        f"{year_month('date_day')} AS year_month_no",
        f"{month_start('date_day')} AS month_start_date",
        "date_day = last_day(date_day) AS is_month_end",
    )


def dim_loan_type(stg_loan: DataFrame, code_lookup: DataFrame) -> DataFrame:
    """Build the dimension of loan products in use, with names from the code lookup."""
    loan_types = _get_used_codes(
        stg_loan, "loan_type_id", code_lookup, "loan_type"
    ).selectExpr(
        "loan_type_id",
        "coalesce(label, 'unknown') AS loan_type_name",
        "coalesce(category, 'unknown') AS loan_type_group",
    )
    unknown = {
        "loan_type_id": UNKNOWN,
        "loan_type_name": "unknown",
        "loan_type_group": "unknown",
    }
    return upsert_static_members(loan_types, "loan_type_id", unknown)


def dim_partner(stg_partner_loan: DataFrame, code_lookup: DataFrame) -> DataFrame:
    """Build the dimension of partners in use, with names from the code lookup and a member for direct loans."""
    partners = _get_used_codes(
        stg_partner_loan, "partner_id", code_lookup, "partner"
    ).selectExpr(
        "partner_id",
        "coalesce(label, 'Unmapped partner') AS partner_name",
        "coalesce(category, 'partner') AS channel_type",
    )
    direct = {
        "partner_id": DIRECT,
        "partner_name": "Direct (no partner)",
        "channel_type": "direct",
    }
    unknown = {
        "partner_id": UNKNOWN,
        "partner_name": "Unknown",
        "channel_type": "unknown",
    }
    return upsert_static_members(partners, "partner_id", direct, unknown)


def dim_movement_status(
    stg_movement_status: DataFrame,
    code_lookup: DataFrame,
    status_edits: DataFrame | None = None,
) -> DataFrame:
    """Map each source status to a stage using ``status_edits``, falling back to the status map, then 'unmapped'."""
    if status_edits is not None:
        edits = status_edits.selectExpr("'status_map' AS code_set", "*")
        unchanged_codes = code_lookup.join(edits, ["code_set", "code"], "left_anti")
        code_lookup = unchanged_codes.unionByName(edits, allowMissingColumns=True)
    status_map = _get_code_list(code_lookup, "status_map", "source_description")
    statuses = stg_movement_status.join(
        status_map, "source_description", "left"
    ).selectExpr(
        "movement_id",
        "source_description",
        "coalesce(label, 'unmapped') AS status_name",
        f"coalesce(lifecycle_order, {_DEFAULT_RANK}) AS lifecycle_order",
        "coalesce(is_terminal, false) AS is_terminal",
        "coalesce(is_active_book, false) AS is_active_book",
    )
    unknown = {
        "movement_id": UNKNOWN,
        "source_description": "unknown",
        "status_name": "unknown",
        "lifecycle_order": _DEFAULT_RANK,
        "is_terminal": False,
        "is_active_book": False,
    }
    return upsert_static_members(statuses, "movement_id", unknown)


def _get_code_list(code_lookup: DataFrame, code_set: str, join_key: str) -> DataFrame:
    return code_lookup.filter(f"code_set = '{code_set}'").withColumnRenamed(
        "code", join_key
    )


def _get_used_codes(
    df: DataFrame, join_key: str, code_lookup: DataFrame, code_set: str
) -> DataFrame:
    return (
        df.select(join_key)
        .distinct()
        .join(_get_code_list(code_lookup, code_set, join_key), join_key, "left")
    )
