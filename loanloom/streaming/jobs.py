"""Streaming job definitions.

Each job reads ``<source>.parquet`` directories from a warehouse's source directory and writes its table and checkpoint
under ``<output_dir>/streaming/<job>``. ``files_per_batch`` limits the size of a micro-batch.
"""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from loanloom.functions import amount, exprs, literal, local_date
from loanloom.models import loans, staging
from loanloom.models.repayments import ALLOCATION_COLUMNS
from loanloom.operators.joins import filter_by_ids, lookup_join
from loanloom.params import Params
from loanloom.plans.warehouse import Warehouse
from loanloom.sources.schemas import SOURCE_SCHEMAS, stream_source
from loanloom.sources.skew import SourceSkew
from loanloom.streaming.maintenance import (
    StreamJob,
    maintain_aggregate,
    maintain_interval_matches,
    maintain_recomputed_groups,
    maintain_totals,
)

# A payment posted to the ledger after more than this many hours counts as late.
_POSTING_HOURS = 24

# Hours a lender has to settle a commitment.
_SETTLEMENT_HOURS = 72


def daily_collections(
    warehouse: Warehouse, files_per_batch: int | None = None
) -> StreamJob:
    """Maintain collection totals per business day and channel, deduplicating redelivered payments."""
    payments = _read_stream(warehouse, "repayment", files_per_batch).selectExpr(
        "id",
        f"{local_date('paid_at', warehouse.params.utc_offset_hours)} AS paid_date",
        "coalesce(lower(payment_channel), 'unknown') AS payment_channel",
        f"{amount('amount')} AS amount",
        f"posted_at > paid_at + INTERVAL {_POSTING_HOURS} HOURS AS is_late",
    )
    sums = {
        "payments": "1",
        "paid_amount": "amount",
        "late_posted_payments": "int(is_late)",
    }
    job_dir = _get_job_dir(warehouse, "daily_collections")
    return maintain_totals(
        payments.filter("amount > 0"), job_dir, ["paid_date", "payment_channel"], sums
    )


def current_loans(
    warehouse: Warehouse, files_per_batch: int | None = None
) -> StreamJob:
    """Maintain the latest version of each loan, ignoring stale versions that arrive late."""
    latest = staging.get_latest_loan_versions(
        _read_stream(warehouse, "loan", files_per_batch)
    )
    return maintain_aggregate(
        latest, _get_job_dir(warehouse, "current_loans"), ["loan_id"]
    )


def loan_milestones(
    warehouse: Warehouse, files_per_batch: int | None = None
) -> StreamJob:
    """Maintain each loan's milestones and current status using the batch model. Code lookups are treated as static."""
    movements = _read_stream(warehouse, "loan_movement", files_per_batch)
    milestones = loans.int_loan_milestones(movements, warehouse["dim_movement_status"])
    return maintain_aggregate(
        milestones, _get_job_dir(warehouse, "loan_milestones"), ["loan_id"]
    )


def repayment_allocation(
    warehouse: Warehouse, files_per_batch: int | None = None
) -> StreamJob:
    """Allocate payments to installments of a static schedule. A late-arriving payment restates later allocations."""

    def recompute_allocation(
        history: dict[str, DataFrame], loan_ids: DataFrame
    ) -> DataFrame:
        hot_keys = warehouse.skew.hot_keys(repayment_schedule="loan_id")
        schedule = filter_by_ids(
            warehouse["repayment_schedule"], "loan_id", loan_ids, hot_keys
        )
        allocation = warehouse.variant(**history, repayment_schedule=schedule)[
            "int_repayment_allocation"
        ]
        return allocation.selectExpr(*ALLOCATION_COLUMNS)

    streams = {
        "repayment": (_read_stream(warehouse, "repayment", files_per_batch), "loan_id")
    }
    keys = ["loan_id", "repayment_id", "schedule_id"]
    return maintain_recomputed_groups(
        streams,
        recompute_allocation,
        _get_job_dir(warehouse, "repayment_allocation"),
        keys,
    )


def customer_versions(
    warehouse: Warehouse, files_per_batch: int | None = None
) -> StreamJob:
    """Maintain SCD Type 2 customer history from record changes and credit assessments, including late arrivals."""

    def recompute_versions(
        history: dict[str, DataFrame], customer_ids: DataFrame
    ) -> DataFrame:
        return warehouse.variant(**history)["customer_history"].selectExpr(
            "customer_id",
            "sequence_no",
            "entity_type",
            "customer_name",
            "email",
            "phone_number",
            "province_id",
            "city_id",
            "is_borrower",
            "is_lender",
            "credit_score",
            "credit_grade AS assessed_grade",
            "valid_from",
            "valid_to",
            "is_current",
        )

    streams = {
        "customer_master": (
            _read_stream(warehouse, "customer_master", files_per_batch),
            "id",
        ),
        "credit_assessment": (
            _read_stream(warehouse, "credit_assessment", files_per_batch),
            "customer_id",
        ),
    }
    return maintain_recomputed_groups(
        streams,
        recompute_versions,
        _get_job_dir(warehouse, "customer_versions"),
        ["customer_id", "sequence_no"],
    )


def fund_settlement(
    warehouse: Warehouse, files_per_batch: int | None = None
) -> StreamJob:
    """Track whether each commitment was settled on time. Commitments and their records may arrive in any order."""

    def recompute_settlement(
        history: dict[str, DataFrame], fund_ids: DataFrame
    ) -> DataFrame:
        sources = {
            name: df.to(StructType.fromDDL(SOURCE_SCHEMAS[name]))
            for name, df in history.items()
        }
        return warehouse.variant(**sources).apply(timely_settlement)

    # Every micro-batch reprocesses its groups' history, so store only the columns that the join needs.
    commitments, records = (
        _read_stream(warehouse, name, files_per_batch)
        for name in ("fund", "fund_record")
    )
    streams = {
        "fund": (commitments.select("id", "loan_id", "nominal", "created_at"), "id"),
        "fund_record": (
            records.select("id", "funding_id", "amount", "is_settled", "created_at"),
            "funding_id",
        ),
    }
    job_dir = _get_job_dir(warehouse, "fund_settlement")
    return maintain_interval_matches(
        streams,
        recompute_settlement,
        job_dir,
        "fund_id",
        "created_at",
        timedelta(hours=_SETTLEMENT_HOURS),
    )


def timely_settlement(
    stg_fund: DataFrame,
    stg_fund_record: DataFrame,
    params: Params,
    skew: SourceSkew,
    hours: int = _SETTLEMENT_HOURS,
) -> DataFrame:
    """Return the amount settled within ``hours`` after each commitment, and whether it covers the commitment."""
    records = lookup_join(
        stg_fund_record.filter("is_settled"),
        stg_fund.select("fund_id", "funded_at"),
        "fund_id",
        skew.hot_keys(fund_record="funding_id"),
        salt="fund_record_id",
        how="inner",
    )
    on_time_records = records.filter(
        f"recorded_at BETWEEN funded_at AND funded_at + INTERVAL {hours} HOURS"
    )
    settled_totals = on_time_records.groupBy("fund_id").agg(
        *exprs(
            "count(*) AS records",
            "sum(amount) AS amount",
            "max(recorded_at) AS last_settled_at",
        )
    )
    return stg_fund.join(settled_totals, "fund_id", "left").selectExpr(
        "fund_id",
        "committed_amount",
        "coalesce(records, 0) AS settled_records",
        "coalesce(amount, 0) AS settled_amount",
        "last_settled_at",
        f"coalesce(amount, 0) >= committed_amount - {literal(params.tolerance)} AS is_settled_in_time",
    )


def _read_stream(
    warehouse: Warehouse, source: str, files_per_batch: int | None
) -> DataFrame:
    return stream_source(warehouse.spark, warehouse.source_dir, source, files_per_batch)


def _get_job_dir(warehouse: Warehouse, job: str) -> str:
    return f"{warehouse.output_dir}/streaming/{job}"
