"""Payment ingestion: validation and append-only allocation."""

from pyspark.sql import DataFrame

from loanloom.functions import exprs
from loanloom.models import staging
from loanloom.models.repayments import ALLOCATION_COLUMNS, allocate_payments
from loanloom.operators.joins import filter_by_ids, lookup_join
from loanloom.operators.lineage import materialize
from loanloom.operators.skew import find_hot_keys
from loanloom.plans.warehouse import Warehouse
from loanloom.session import run_concurrently
from loanloom.sources.batches import BatchLog
from loanloom.sources.tables import Layout


def validate_payments(warehouse: Warehouse) -> tuple[DataFrame, DataFrame]:
    """Deduplicate payments, write each to the accepted or quarantine table, and return both tables.

    Both keep all source columns, plus the validation ``outcome`` and the number of ``copies`` received. A payment
    is quarantined as 'bad_amount', 'not_positive' or 'unknown_loan', whichever rule matches first.
    """
    raw_payments = warehouse["repayment"]
    payments = raw_payments.groupBy(*exprs(*raw_payments.columns)).agg(
        *exprs("count(*) AS copies")
    )
    loans = warehouse["loan"].selectExpr("loan_id", "true AS is_known").distinct()
    outcome_expr = """CASE
        WHEN amount IS NULL OR isnan(amount) OR abs(amount) = double('infinity') THEN 'bad_amount'
        WHEN amount <= 0 THEN 'not_positive'
        WHEN is_known IS NULL THEN 'unknown_loan'
        ELSE 'accepted' END"""
    joined = lookup_join(
        payments,
        loans,
        "loan_id",
        warehouse.skew.hot_keys(repayment="loan_id"),
        salt="id",
    )
    validated = materialize(
        joined.selectExpr(
            *raw_payments.columns, f"{outcome_expr} AS outcome", "copies"
        ),
        "intake",
    )
    tables = {
        "repayment_accepted": validated.filter("outcome = 'accepted'"),
        "repayment_quarantine": validated.filter("outcome <> 'accepted'"),
    }
    return tuple(
        run_concurrently(
            warehouse.spark,
            lambda name: warehouse.publish("intake", name, tables[name]),
            tables,
        )
    )


def payment_ledger(warehouse: Warehouse) -> BatchLog:
    """Return the append-only payment fact table, partitioned by batch and payment month."""
    layout = Layout(by_month="paid_date", cluster_by=("loan_id",))
    return BatchLog(
        warehouse.spark,
        f"{warehouse.output_dir}/warehouse/fact_repayment_ledger",
        layout,
    )


def append_payments(warehouse: Warehouse, batch: DataFrame, batch_no: int) -> None:
    """Allocate a batch of ``repayment`` rows to amounts left unpaid by earlier batches, and append it to the ledger.

    Stored rows are immutable, so a late-arriving payment is allocated after those already booked. Batches that
    are already loaded and payments received in an earlier batch are skipped.
    """
    ledger = payment_ledger(warehouse)
    if ledger.receipt(batch_no):
        return
    loan_ids = materialize(batch.select("loan_id").distinct(), "loans")
    schedule_hot_keys = warehouse.skew.hot_keys(repayment_schedule="loan_id")
    hot_keys = find_hot_keys(batch, ["loan_id"]) | schedule_hot_keys
    cleaned = staging.base_repayment(batch, warehouse.params)
    payments = cleaned.selectExpr(
        "loan_id", "repayment_id", "paid_at", "paid_date", "paid_amount"
    )
    if prior_batches := ledger.finished(before=batch_no):
        ledger_entries = ledger.read(prior_batches)
        prior_allocations = filter_by_ids(
            ledger_entries,
            "loan_id",
            loan_ids,
            find_hot_keys(ledger_entries, ["loan_id"]),
        )
        # Carry each loan's total paid to date forward as one row. Its timestamp is null, so it sorts first.
        prior_totals = prior_allocations.groupBy("loan_id").agg(
            *exprs("sum(allocated_amount) AS paid_amount")
        )
        new_payments = payments.dropDuplicates(["repayment_id"]).join(
            prior_allocations, "repayment_id", "left_anti"
        )
        payments = new_payments.unionByName(prior_totals, allowMissingColumns=True)
    installments = filter_by_ids(
        warehouse["base_repayment_schedule"], "loan_id", loan_ids, schedule_hot_keys
    )
    allocations = allocate_payments(
        payments, installments, warehouse.params, hot_keys
    ).filter("repayment_id IS NOT NULL")
    ledger.append(batch_no, allocations.selectExpr(*ALLOCATION_COLUMNS))
