"""Catalog of all warehouse models, in topological order."""

import inspect
from collections import Counter
from collections.abc import Callable, Container, Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from loanloom.models import (
    arrears,
    balances,
    customers,
    funding,
    loans,
    lookups,
    marts,
    repayments,
    staging,
)
from loanloom.sources.tables import Layout

# Parameters that are injected from the run context rather than resolved as tables.
RUN_ARGUMENTS = ("spark", "params", "skew", "status_edits")


def get_input_tables(function: Callable) -> tuple[str, ...]:
    """Return the sources and models named by a function's required parameters."""
    parameters = inspect.signature(function).parameters.values()
    return tuple(
        param.name
        for param in parameters
        if param.default is param.empty and param.name not in RUN_ARGUMENTS
    )


@dataclass(frozen=True)
class Model:
    """Definition of a warehouse model.

    Attributes:
        layer: The namespace under which it is stored.
        layout: Its storage layout; None for a view-only model.
        gated_by: Quality gates: models that it doesn't read, but whose checks validate its inputs.
        is_cheap: Whether it only filters, renames or explodes its input, so materializing it would save nothing.
    """

    compute: Callable[..., DataFrame]
    layer: str
    layout: Layout | None = None
    gated_by: tuple[str, ...] = ()
    is_cheap: bool = False

    @property
    def name(self) -> str:
        return self.compute.__name__

    @property
    def inputs(self) -> tuple[str, ...]:
        return get_input_tables(self.compute)


_MODELS = (
    Model(staging.base_fund, "base", is_cheap=True),
    Model(staging.base_repayment, "base", is_cheap=True),
    Model(staging.base_repayment_schedule, "base", is_cheap=True),
    Model(staging.stg_movement_status, "staging", is_cheap=True),
    Model(staging.stg_loan, "staging"),
    Model(staging.stg_loan_movement, "staging"),
    Model(staging.stg_disbursement, "staging"),
    Model(staging.stg_partner_loan, "staging"),
    Model(staging.stg_fund, "staging"),
    Model(staging.stg_fund_record, "staging"),
    Model(staging.stg_insurance, "staging"),
    Model(staging.stg_customer, "staging"),
    Model(staging.stg_individual, "staging"),
    Model(staging.stg_company, "staging"),
    Model(staging.stg_repayment_schedule, "staging"),
    Model(staging.stg_repayment, "staging"),
    Model(staging.stg_credit_assessment, "staging"),
    Model(lookups.dim_date, "warehouse", Layout()),
    Model(lookups.dim_loan_type, "warehouse", Layout()),
    Model(lookups.dim_movement_status, "warehouse", Layout()),
    Model(lookups.dim_partner, "warehouse", Layout()),
    Model(
        repayments.int_repayment_allocation,
        "intermediate",
        Layout(by_month="paid_date"),
        gated_by=("stg_repayment", "stg_repayment_schedule"),
    ),
    Model(loans.int_loan_milestones, "intermediate", gated_by=("stg_loan_movement",)),
    Model(loans.loan_applications, "intermediate"),
    Model(loans.loan_lifecycle, "intermediate"),
    Model(loans.loan_schedule_totals, "intermediate"),
    Model(loans.loan_payment_totals, "intermediate"),
    Model(loans.loan_source_rollups, "intermediate"),
    Model(loans.loan_positions, "intermediate"),
    Model(loans.loan_balance, "intermediate", is_cheap=True),
    Model(
        loans.loan_first_payment_default,
        "intermediate",
        gated_by=("stg_repayment", "stg_repayment_schedule"),
    ),
    Model(
        customers.customer_history,
        "intermediate",
        gated_by=("stg_individual", "stg_company"),
    ),
    Model(customers.int_customer_versions, "intermediate", is_cheap=True),
    Model(
        customers.acquisition_channels, "intermediate", gated_by=("stg_disbursement",)
    ),
    Model(loans.loan_borrower_at_request, "intermediate"),
    Model(balances.loan_spans, "intermediate"),
    Model(balances.arrears_spans, "intermediate"),
    Model(arrears.loan_daily_arrears, "intermediate", is_cheap=True),
    Model(arrears.loan_arrears_summary, "intermediate"),
    Model(arrears.loan_risk_indicators, "intermediate"),
    Model(arrears.borrower_repayment_behaviour, "intermediate"),
    Model(
        customers.dim_customer,
        "warehouse",
        Layout(cluster_by=("customer_id", "sequence_no")),
    ),
    Model(
        loans.fact_loan,
        "warehouse",
        Layout(
            by_month="disbursed_date",
            cluster_by=("loan_type_id", "borrower_customer_id", "loan_id"),
        ),
    ),
    Model(loans.fact_loan_movement, "warehouse", Layout()),
    Model(
        repayments.fact_repayment_schedule,
        "warehouse",
        Layout(by_month="due_date", cluster_by=("loan_id", "schedule_id")),
    ),
    Model(
        repayments.fact_repayment,
        "warehouse",
        Layout(by_month="paid_date", cluster_by=("loan_id", "repayment_id")),
    ),
    Model(
        funding.fact_funding,
        "warehouse",
        Layout(by_month="funded_date", cluster_by=("lender_customer_id", "fund_id")),
        gated_by=("stg_fund",),
    ),
    Model(
        arrears.fact_loan_daily_snapshot,
        "warehouse",
        Layout(by_day="snapshot_date", cluster_by=("loan_id",)),
        is_cheap=True,
    ),
    Model(
        marts.mart_delinquency,
        "marts",
        Layout(by_day="snapshot_date", cluster_by=("loan_type_id",)),
        gated_by=("fact_loan_daily_snapshot",),
    ),
    Model(
        marts.mart_loan_performance,
        "marts",
        Layout(),
        gated_by=("fact_repayment_schedule", "fact_loan_daily_snapshot"),
    ),
    Model(
        marts.mart_customer_360,
        "marts",
        Layout(cluster_by=("customer_id",)),
        gated_by=(
            "fact_repayment_schedule",
            "fact_funding",
            "fact_loan_daily_snapshot",
        ),
    ),
    Model(marts.mart_credit_score_by_segment, "marts", Layout()),
)

MODELS = {model.name: model for model in _MODELS}

# The staging model of each source that grows over time; the two customer master tables are listed separately.
STAGED_SOURCES = tuple(
    model.name
    for model in _MODELS
    if model.layer == "staging"
    and model.name not in ("stg_movement_status", "stg_customer")
)

SNAPSHOT = "fact_loan_daily_snapshot"
MARTS = tuple(model.name for model in _MODELS if model.layer == "marts")

# Tables written by a full build. The status transition fact is written only on request.
CORE_TABLES = tuple(
    model.name
    for model in _MODELS
    if model.layout and model.name != "fact_loan_movement"
)


def get_upstream_models(names: Iterable[str], with_gates: bool = False) -> list[str]:
    """Return the named models and their transitive dependencies, in catalog order."""
    required = set(names)
    if unknown := required - MODELS.keys():
        raise ValueError(f"unknown models: {', '.join(sorted(unknown))}")
    for model in reversed(_MODELS):
        if model.name in required:
            required.update(model.inputs, model.gated_by if with_gates else ())
    return [name for name in MODELS if name in required]


def find_reused_models(
    reads: Iterable[str],
    at_hand: Container[str] = (),
    get_inputs: Callable[[str], Iterable[str]] = lambda name: MODELS[name].inputs,
) -> list[str]:
    """Return the models worth materializing: those read more than once and not cheap to recompute.

    ``reads`` lists a table's name once per planned scan. Models in ``at_hand`` are already available, so reads
    of their inputs are not counted.
    """
    read_counts = Counter(reads)
    pending = [model for model in _MODELS if model.name not in at_hand]
    for model in reversed(pending):
        if read_counts[model.name]:
            read_counts.update(get_inputs(model.name))
    return [
        model.name
        for model in pending
        if read_counts[model.name] > 1 and not model.is_cheap
    ]
