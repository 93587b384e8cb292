"""Build and publish tables of data quality findings and check results."""

import logging
from collections import Counter
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession

from loanloom.operators.unions import union_all
from loanloom.plans.warehouse import Warehouse
from loanloom.quality.checks import (
    ERROR,
    Check,
    CheckResult,
    RowRule,
    find_rule_violations,
    group_by_model,
    log,
    log_violations,
)
from loanloom.quality.suite import REQUIRED_COLUMNS
from loanloom.session import run_concurrently
from loanloom.sources.records import from_records

NAMESPACE = "quality"


def union_violations(warehouse: Warehouse, checks: Sequence[Check]) -> DataFrame:
    """Union the violations of several checks of the same type."""
    return union_all(
        run_concurrently(
            warehouse.spark, lambda check: check.violations(warehouse), checks
        )
    )


def build_rule_findings(warehouse: Warehouse, rules: Iterable[RowRule]) -> DataFrame:
    """Return one finding per rule and violating row, using the model's first column as ``row_id``."""
    findings = []
    for model, model_rules in group_by_model(rules).items():
        df = warehouse[model]
        labels = {
            rule: f"struct('{rule.name}' AS rule, '{rule.severity}' AS severity)"
            for rule in model_rules
        }
        findings.append(
            find_rule_violations(df, labels).selectExpr(
                "broken.*", f"'{model}' AS model", f"{df.columns[0]} AS row_id"
            )
        )
    return union_all(findings)


def profile_nulls(model: str, df: DataFrame) -> DataFrame:
    """Count the nulls in each column of a model in one pass, and flag required columns that contain any."""
    required = REQUIRED_COLUMNS.get(model, ())
    column_stats = ", ".join(
        f"struct('{name}' AS column_name, count(*) AS row_count, count_if({name} IS NULL) AS null_count, "
        f"{name in required} AS is_required)"
        for name in df.columns
    )
    profile = df.selectExpr(f"array({column_stats}) AS columns").selectExpr(
        f"'{model}' AS model", "inline(columns)"
    )
    return profile.selectExpr("*", "null_count = 0 OR NOT is_required AS is_passed")


def publish_findings(
    warehouse: Warehouse, name: str, findings: DataFrame, failing: str = "true"
) -> DataFrame:
    """Publish findings for remediation, and log an error if any row matches the ``failing`` predicate."""
    published = warehouse.publish(NAMESPACE, name, findings)
    log_violations(name, ERROR, published.filter(failing).count())
    return published


def verdict(results: Iterable[CheckResult]) -> str:
    """Return 'failed' if any error-severity check has violations, otherwise 'passed'. Warnings are ignored."""
    return "failed" if any(result.status == ERROR for result in results) else "passed"


def build_results_table(
    spark: SparkSession, results: Iterable[CheckResult]
) -> DataFrame:
    """Return one row per check, including the model and columns it covers."""
    return from_records(
        spark,
        (
            (
                r.check.name,
                r.check.model,
                r.check.subject,
                r.check.severity,
                r.violations,
                r.status,
            )
            for r in results
        ),
        "check_name string, model string, subject string, severity string, violations bigint, status string",
    )


def build_summary_table(
    spark: SparkSession, results: Sequence[CheckResult]
) -> DataFrame:
    """Sum violations by check name. A required column with nulls counts as one violation regardless of null count."""
    totals = Counter()
    for result in results:
        check = result.check
        counts_once = check.name == "required_columns"
        totals[check.name, check.severity] += (
            min(result.violations, 1) if counts_once else result.violations
        )
    return from_records(
        spark,
        (
            (name, severity, total, severity if total else "pass")
            for (name, severity), total in totals.items()
        ),
        "check_name string, severity string, violations bigint, status string",
    )


def publish_results(warehouse: Warehouse, results: Sequence[CheckResult]) -> DataFrame:
    """Publish the ``check_results``, ``report`` and ``verdict`` tables, and return the report."""
    spark, outcome = warehouse.spark, verdict(results)
    log.log(
        logging.ERROR if outcome == "failed" else logging.INFO,
        "quality verdict: %s",
        outcome,
    )
    tables = {
        "report": build_summary_table(spark, results),
        "check_results": build_results_table(spark, results),
        "verdict": from_records(spark, [(outcome,)], "verdict string"),
    }
    report, *_ = run_concurrently(
        spark, lambda name: warehouse.publish(NAMESPACE, name, tables[name]), tables
    )
    return report
