"""Data quality check definitions for the warehouse."""

from collections.abc import Iterable

from loanloom.functions import literal
from loanloom.models.lookups import STAGES
from loanloom.params import Params
from loanloom.plans.catalog import SNAPSHOT
from loanloom.quality import reconciliations
from loanloom.quality.checks import (
    WARN,
    Assertion,
    Check,
    DailyUniqueKey,
    ForeignKey,
    ReportingDayAssertion,
    RowRule,
    UniqueKey,
)

# Unique keys by model.
_UNIQUE_KEYS = {
    "stg_movement_status": ["movement_id"],
    "stg_loan": ["loan_id"],
    "stg_loan_movement": ["loan_movement_id"],
    "stg_disbursement": ["disbursement_id"],
    "stg_partner_loan": ["loan_id"],
    "stg_fund": ["fund_id"],
    "stg_fund_record": ["fund_record_id"],
    "stg_insurance": ["loan_id"],
    "stg_individual": ["customer_id, source_updated_at"],
    "stg_company": ["customer_id, source_updated_at"],
    "stg_repayment_schedule": ["schedule_id", "loan_id, installment_no"],
    "stg_repayment": ["repayment_id"],
    "stg_credit_assessment": ["credit_assessment_id"],
    "dim_date": ["date_day"],
    "dim_loan_type": ["loan_type_id"],
    "dim_movement_status": ["movement_id"],
    "dim_partner": ["partner_id"],
    "dim_customer": ["customer_key"],
    "fact_loan": ["loan_id"],
    "fact_repayment_schedule": ["schedule_id", "loan_id, installment_no"],
    "fact_repayment": ["repayment_allocation_key"],
    "fact_funding": ["fund_id"],
    "fact_loan_daily_snapshot": ["snapshot_date, loan_id"],
    "mart_delinquency": ["snapshot_date, loan_type_id, partner_id, grade"],
    "mart_loan_performance": [
        "disbursement_cohort, loan_type_id, partner_id, grade, repayment_mode"
    ],
    "mart_customer_360": ["customer_id"],
    "mart_credit_score_by_segment": ["segment_type, segment_value"],
}

# Non-nullable columns by model.
REQUIRED_COLUMNS = {
    "stg_movement_status": ["movement_id"],
    "stg_loan": ["loan_id", "borrower_customer_id"],
    "stg_loan_movement": ["loan_movement_id", "loan_id"],
    "stg_disbursement": ["disbursement_id"],
    "stg_fund": ["fund_id"],
    "stg_fund_record": ["fund_record_id"],
    "stg_individual": ["customer_id"],
    "stg_company": ["customer_id"],
    "stg_repayment_schedule": ["schedule_id"],
    "stg_repayment": ["repayment_id"],
    "stg_credit_assessment": ["credit_assessment_id"],
    "dim_date": ["date_day"],
    "dim_loan_type": ["loan_type_id"],
    "dim_movement_status": ["movement_id", "status_name"],
    "dim_partner": ["partner_id"],
    "dim_customer": ["customer_key", "customer_id", "valid_from", "valid_to"],
    "fact_loan": [
        "loan_id",
        "borrower_customer_key",
        "loan_type_id",
        "partner_id",
        "current_movement_id",
    ],
    "fact_repayment_schedule": ["schedule_id"],
    "fact_repayment": ["repayment_allocation_key", "allocated_amount"],
    "fact_funding": ["fund_id", "lender_customer_key"],
    "fact_loan_daily_snapshot": ["snapshot_date"],
    "mart_customer_360": ["customer_id"],
}

# Foreign keys: model, column, parent model, parent column.
_FOREIGN_KEYS = [
    ("stg_loan", "source_movement_id", "stg_movement_status", "movement_id"),
    ("stg_loan_movement", "movement_id", "stg_movement_status", "movement_id"),
    ("stg_loan_movement", "loan_id", "stg_loan", "loan_id"),
    ("stg_disbursement", "loan_id", "stg_loan", "loan_id"),
    ("stg_partner_loan", "loan_id", "stg_loan", "loan_id"),
    ("stg_fund", "loan_id", "stg_loan", "loan_id"),
    ("stg_fund_record", "fund_id", "stg_fund", "fund_id"),
    ("stg_insurance", "loan_id", "stg_loan", "loan_id"),
    ("stg_repayment_schedule", "loan_id", "stg_loan", "loan_id"),
    ("stg_repayment", "loan_id", "stg_loan", "loan_id"),
    ("fact_loan", "borrower_customer_key", "dim_customer", "customer_key"),
    ("fact_loan", "loan_type_id", "dim_loan_type", "loan_type_id"),
    ("fact_loan", "partner_id", "dim_partner", "partner_id"),
    ("fact_loan", "current_movement_id", "dim_movement_status", "movement_id"),
    ("fact_funding", "lender_customer_key", "dim_customer", "customer_key"),
    ("fact_loan_daily_snapshot", "snapshot_date", "dim_date", "date_day"),
]

# Maximum deviation from 1 for the sum of a loan's lender shares.
_FUND_RATIO_TOLERANCE = "0.01"

STATUS_MAPPED = RowRule(
    "status_mapped", "dim_movement_status", "status_name = 'unmapped'", severity=WARN
)
NO_OVERPAYMENT = RowRule(
    "no_overpayment", "fact_repayment", "is_overpayment", severity=WARN
)
REPAID_NOTHING_REMAINING = Assertion(
    "repaid_nothing_remaining",
    "fact_repayment_schedule",
    reconciliations.open_installments_of_repaid_loans,
    own_columns=("loan_id", "schedule_id", "remaining_amount"),
)
SNAPSHOT_RECONCILIATION = ReportingDayAssertion(
    "snapshot_reconciliation",
    "fact_loan_daily_snapshot",
    reconciliations.snapshot_against_fact,
    "NOT is_passed",
)


def key_checks() -> list[UniqueKey]:
    """Return a uniqueness check for each declared key."""
    return [
        (DailyUniqueKey if model == SNAPSHOT else UniqueKey)(
            "unique_keys", model, tuple(key.split(", ")), subject=key
        )
        for model, keys in _UNIQUE_KEYS.items()
        for key in keys
    ]


def required_column_checks() -> list[RowRule]:
    """Return a not-null check for each required column."""
    return [
        RowRule("required_columns", model, f"{column} IS NULL", subject=column)
        for model, columns in REQUIRED_COLUMNS.items()
        for column in columns
    ]


def foreign_key_checks() -> list[ForeignKey]:
    """Return a referential integrity check for each foreign key."""
    return [
        ForeignKey("orphan_references", *foreign_key, subject=foreign_key[1])
        for foreign_key in _FOREIGN_KEYS
    ]


def value_rules() -> list[RowRule]:
    """Return row-level rules for accepted values, arithmetic, ranges and status mapping."""
    return [
        RowRule(
            "accepted_repayment_mode",
            "stg_loan",
            "repayment_mode NOT IN ('installment', 'lump_sum')",
        ),
        RowRule(
            "due_amount_adds_up",
            "stg_repayment_schedule",
            "abs(due_principal + due_interest - due_amount) > 1",
        ),
        RowRule("positive_payment", "stg_repayment", "paid_amount <= 0"),
        STATUS_MAPPED,
    ]


def loan_rules(params: Params) -> list[RowRule]:
    """Return consistency rules for a loan's status, disbursement, funding, schedule, timeline and write-off."""
    schedule_mismatch = f"abs(nominal_loan - coalesce(scheduled_principal_total, 0)) > {literal(params.tolerance)}"
    out_of_order_conditions = (
        "approved_at < requested_at",
        "disbursed_at < coalesce(approved_at, requested_at)",
        "closed_at < coalesce(disbursed_at, approved_at, requested_at)",
    )
    warnings = {
        "status_agrees": "has_status_mismatch",
        "disbursement_recorded": "disbursed_at IS NOT NULL AND disbursement_bank_id IS NULL",
        "fund_ratio_sums_to_one": f"abs(fund_ratio_total - 1) > {_FUND_RATIO_TOLERANCE}",
        "schedule_matches_principal": f"disbursed_at IS NOT NULL AND {schedule_mismatch}",
        "lifecycle_ordered": " OR ".join(out_of_order_conditions),
    }
    valid_write_off = "outstanding_principal = 0 AND written_off_amount > 0"
    return [
        *(
            RowRule(name, "fact_loan", condition, severity=WARN)
            for name, condition in warnings.items()
        ),
        RowRule(
            "write_off_consistent",
            "fact_loan",
            f"current_status_name = 'written_off' AND NOT ({valid_write_off})",
        ),
    ]


def reconciliation_checks() -> list[Assertion]:
    """Return checks for cross-model consistency and customer history integrity."""
    return [
        Assertion(
            "allocation_lossless",
            "int_repayment_allocation",
            reconciliations.allocation_differences,
        ),
        SNAPSHOT_RECONCILIATION,
        Assertion(
            "versions_contiguous",
            "dim_customer",
            reconciliations.version_links,
            "is_broken",
        ),
        Assertion(
            "one_current_version",
            "dim_customer",
            reconciliations.version_audit,
            "current_rows <> 1",
        ),
        Assertion("no_fanout", "fact_loan", reconciliations.dimension_fanout),
    ]


def data_checks(params: Params) -> list[Check]:
    """Return all data checks."""
    return [
        *key_checks(),
        *required_column_checks(),
        *foreign_key_checks(),
        *value_rules(),
        *loan_rules(params),
        NO_OVERPAYMENT,
        REPAID_NOTHING_REMAINING,
        *reconciliation_checks(),
    ]


def status_map_checks() -> list[RowRule]:
    """Return checks that the manually maintained status map references only known lifecycle stages."""
    accepted_stages = ", ".join(map(literal, (*STAGES, "unmapped", "unknown")))
    return [
        RowRule(
            "known_stage",
            "dim_movement_status",
            f"status_name NOT IN ({accepted_stages})",
        )
    ]


def checks_for_models(models: Iterable[str], params: Params) -> list[Check]:
    """Return the data and status map checks whose inputs are all in ``models``."""
    available = set(models)
    return [
        check
        for check in (*data_checks(params), *status_map_checks())
        if available.issuperset(check.inputs)
    ]
