"""Entry points for jobs that require only a directory of source tables."""

from pyspark.sql import DataFrame, SparkSession

from loanloom.incremental.payments import validate_payments
from loanloom.plans.warehouse import Warehouse


def repayment_intake_quarantine(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write accepted and quarantined payments to separate tables and return each payment's validation outcome."""
    accepted, quarantined = validate_payments(Warehouse(spark, source_dir, output_dir))
    return accepted.unionByName(quarantined).selectExpr(
        "id AS repayment_id", "loan_id", "outcome", "copies"
    )
