"""Entry points for data quality checks on a warehouse built from a directory of source tables.

Functions that take an ``output_dir`` write their findings to its ``quality`` namespace and log failures as errors on
the ``loanloom.quality`` logger. A failed check returns its findings and never raises.
"""

from pyspark.sql import DataFrame, SparkSession

from loanloom.operators.unions import union_all
from loanloom.params import Params
from loanloom.plans.catalog import STAGED_SOURCES
from loanloom.plans.warehouse import Warehouse
from loanloom.quality import reconciliations, reports, suite
from loanloom.quality.checks import (
    ERROR,
    materialize_for_checks,
    log_violations,
    run_checks,
)
from loanloom.quality.reports import publish_findings


def dq_unique_keys(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return duplicate values of each model's declared unique keys."""
    checks = suite.key_checks()
    warehouse = materialize_for_checks(Warehouse(spark, source_dir, output_dir), checks)
    return publish_findings(
        warehouse, "unique_keys", reports.union_violations(warehouse, checks)
    )


def dq_null_profile(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the null count of every staged column and whether the column is required."""
    warehouse = Warehouse(spark, source_dir, output_dir)
    models = warehouse.get_all([*STAGED_SOURCES, "dim_loan_type", "dim_partner"])
    profile = union_all(reports.profile_nulls(name, df) for name, df in models.items())
    return publish_findings(
        warehouse, "required_columns", profile, failing="NOT is_passed"
    )


def dq_value_rules(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return rows that violate an accepted-value, arithmetic, range or status mapping rule."""
    warehouse = Warehouse(spark, source_dir)
    # Duplicates violate the same rules, so deduplicating the small result avoids shuffling two full tables.
    with_duplicates = warehouse.variant(
        stg_repayment=warehouse["base_repayment"],
        stg_repayment_schedule=warehouse["base_repayment_schedule"],
    )
    return reports.build_rule_findings(with_duplicates, suite.value_rules()).distinct()


def dq_orphan_references(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return foreign keys in staged data that have no parent row."""
    warehouse = Warehouse(spark, source_dir, output_dir)
    checks = [
        check for check in suite.foreign_key_checks() if check.model in STAGED_SOURCES
    ]
    return publish_findings(
        warehouse, "orphan_references", reports.union_violations(warehouse, checks)
    )


def dq_loan_rules(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return loans whose status, disbursement, funding shares, timeline, schedule or write-off is inconsistent."""
    warehouse = Warehouse(spark, source_dir)
    findings = reports.build_rule_findings(
        warehouse, suite.loan_rules(warehouse.params)
    )
    return findings.selectExpr("row_id AS loan_id", "rule", "severity")


def dq_repayment_rules(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return overpayments, and installments still open on loans marked as repaid."""
    warehouse = Warehouse(spark, source_dir).keep("int_repayment_allocation")
    columns_by_check = {
        suite.NO_OVERPAYMENT: ("repayment_id", "allocated_amount"),
        suite.REPAID_NOTHING_REMAINING: ("schedule_id", "remaining_amount"),
    }
    return union_all(
        check.violations(warehouse).selectExpr(
            f"'{check.name}' AS rule",
            f"'{check.severity}' AS severity",
            "loan_id",
            f"{id_column} AS row_id",
            f"{amount_column} AS amount",
        )
        for check, (id_column, amount_column) in columns_by_check.items()
    )


def dq_allocation_lossless(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return loans whose transferred and allocated totals differ. Reversals aren't allocated, so they appear here."""
    warehouse = Warehouse(spark, source_dir, output_dir)
    return publish_findings(
        warehouse,
        "allocation_lossless",
        warehouse.apply(reconciliations.allocation_differences),
    )


def dq_snapshot_reconciliation(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Reconcile each active loan's outstanding principal between the reporting date's snapshot and the loan fact."""
    warehouse = Warehouse(
        spark, source_dir, output_dir, Params(calendar_start=Params.as_of)
    )
    loans = suite.SNAPSHOT_RECONCILIATION.findings(
        warehouse.keep_shared(suite.SNAPSHOT_RECONCILIATION.inputs)
    )
    return publish_findings(
        warehouse, "snapshot_reconciliation", loans, failing="NOT is_passed"
    )


def audit_customer_versions(warehouse: Warehouse) -> DataFrame:
    """Check that each customer in ``dim_customer`` has contiguous validity periods and exactly one current version."""
    audit = warehouse.apply(reconciliations.version_audit)
    return publish_findings(
        warehouse, "customer_versions", audit, failing="NOT is_passed"
    )


def loan_book_by_dimensions(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Aggregate the loan book by its four dimensions, logging an error if the joins drop or duplicate loans."""
    warehouse = Warehouse(spark, source_dir, output_dir).keep(
        "customer_history", "stg_loan"
    )
    book = warehouse.publish(
        reports.NAMESPACE,
        "loan_book",
        warehouse.apply(reconciliations.book_by_dimensions),
    )
    log_violations(
        "no_fanout",
        ERROR,
        reconciliations.find_loan_count_mismatch(book, warehouse["fact_loan"]).count(),
    )
    return book


def dq_report(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run all data checks and publish per-check results, a summary by check name and the overall verdict."""
    warehouse = Warehouse(spark, source_dir, output_dir)
    checks = suite.data_checks(warehouse.params)
    results = run_checks(materialize_for_checks(warehouse, checks), checks)
    return reports.publish_results(warehouse, results)
