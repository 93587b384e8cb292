"""Derive models from a warehouse's stored tables instead of its sources."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from loanloom.functions import exprs, literal
from loanloom.models import arrears, balances, loans, marts
from loanloom.params import Params
from loanloom.plans.catalog import MARTS, get_input_tables
from loanloom.plans.warehouse import Warehouse
from loanloom.session import run_concurrently
from loanloom.sources.skew import SourceSkew


class StoredWarehouse(Warehouse):
    """A warehouse that reuses stored tables built with the same parameters wherever possible.

    Views used by reports, such as the spans, are derived from the stored fact tables. Anything else is computed
    from ``source_dir`` as usual. Without a ``source_dir`` that raises an error, and no source is ever read.
    """

    def refresh(self) -> None:
        super().refresh()
        expected_params = self.params.as_text()
        self.current = {
            name
            for name in self.stored()
            if self.table(name).receipt().get("params") == expected_params
        }
        self.at_hand |= self.current
        self.skew = SourceSkew(self._keys_of)

    def recipe(self, name: str) -> Callable[..., DataFrame]:
        derive_fn = _FACT_DERIVED_MODELS.get(name)
        facts = (
            (
                table
                for table in get_input_tables(derive_fn)
                if table.startswith("fact_")
            )
            if derive_fn
            else ()
        )
        return (
            derive_fn
            if derive_fn and self.current.issuperset(facts)
            else super().recipe(name)
        )

    def _open(self, name: str) -> DataFrame:
        return self.table(name).read() if name in self.current else super()._open(name)

    def _keys_of(self, source: str) -> DataFrame:
        table, *keys = _SOURCE_KEY_LOCATIONS.get(source, [None])
        return self[table].selectExpr(*keys) if table in self.current else self[source]


def build_marts(
    spark: SparkSession,
    output_dir: str,
    names: Sequence[str] = MARTS,
    params: Params = Params(),
) -> Warehouse:
    """Rebuild and overwrite the named marts using only stored dimensions and facts, and return the warehouse."""
    if unknown := set(names) - set(MARTS):
        raise ValueError(f"these are no marts: {', '.join(sorted(unknown))}")
    warehouse = StoredWarehouse(spark, None, output_dir, params)
    dependent_marts = [
        name for name in names if set(warehouse.inputs_of(name)) & set(MARTS)
    ]
    warehouse.keep_shared(
        table
        for name in names
        for table in warehouse.inputs_of(name)
        if table not in names
    )
    for batch in (set(names) - set(dependent_marts), dependent_marts):
        run_concurrently(spark, warehouse.store, batch)
    return warehouse


def _derive_installments(fact_repayment_schedule: DataFrame) -> DataFrame:
    return fact_repayment_schedule.select(
        "schedule_id",
        "loan_id",
        "installment_no",
        "due_date",
        "due_principal",
        "due_interest",
        "due_amount",
    )


def _derive_commitments(fact_funding: DataFrame) -> DataFrame:
    commitment_cols = (
        "committed_amount",
        "fund_ratio",
        "fund_status",
        "funded_at",
        "source_updated_at",
    )
    return fact_funding.select(
        "fund_id", "loan_id", "lender_customer_id", *commitment_cols
    )


def _derive_positions(fact_loan: DataFrame) -> DataFrame:
    return fact_loan


def _derive_spans(
    fact_loan: DataFrame,
    fact_repayment_schedule: DataFrame,
    fact_repayment: DataFrame,
    params: Params,
    skew: SourceSkew,
) -> DataFrame:
    return balances.loan_spans(
        fact_loan, fact_repayment_schedule, fact_repayment, params, skew
    )


def _derive_collections(
    fact_repayment_schedule: DataFrame, params: Params
) -> tuple[DataFrame, DataFrame]:
    """Return each loan's schedule totals and its payment totals for installments due by the reporting date."""
    due = fact_repayment_schedule.filter(
        f"due_date <= {literal(params.as_of)}"
    ).groupBy("loan_id")
    on_time_expr = (
        "count_if(fully_paid_date <= due_date) AS installments_paid_on_time_count"
    )
    payment_totals = due.agg(
        *exprs("sum(paid_amount) AS paid_on_due_to_date", on_time_expr)
    )
    return loans.loan_schedule_totals(fact_repayment_schedule, params), payment_totals


def _derive_risk_indicators(
    fact_loan: DataFrame,
    fact_repayment_schedule: DataFrame,
    loan_arrears_summary: DataFrame,
    params: Params,
) -> DataFrame:
    totals = _derive_collections(fact_repayment_schedule, params)
    return arrears.loan_risk_indicators(
        fact_loan, loan_arrears_summary, *totals, params
    )


def _derive_repayment_behaviour(
    fact_loan: DataFrame,
    fact_repayment_schedule: DataFrame,
    loan_arrears_summary: DataFrame,
    params: Params,
) -> DataFrame:
    totals = _derive_collections(fact_repayment_schedule, params)
    return arrears.borrower_repayment_behaviour(
        fact_loan, loan_arrears_summary, *totals
    )


# Models that can be derived from stored fact tables, mapped to the functions that derive them.
_FACT_DERIVED_MODELS = {
    "stg_repayment_schedule": _derive_installments,
    "stg_fund": _derive_commitments,
    "loan_positions": _derive_positions,
    "loan_spans": _derive_spans,
    "arrears_spans": _derive_spans,
    "loan_risk_indicators": _derive_risk_indicators,
    "borrower_repayment_behaviour": _derive_repayment_behaviour,
    "mart_delinquency": marts.delinquency_of_days,
}

# Maps each source to the stored table with the same hot keys, then the key columns aliased to their source names.
_SOURCE_KEY_LOCATIONS = {
    "repayment": ["fact_repayment", "loan_id", "transfer_id"],
    "repayment_schedule": ["fact_repayment_schedule", "loan_id"],
    "fund": ["fact_funding", "loan_id", "lender_customer_id AS lender_account_id"],
}
