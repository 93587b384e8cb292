"""Entry points that compute a single model from a directory of source tables.

Materialized models are written under ``output_dir``, overwriting any existing table, and the written rows are
returned. If ``output_dir`` is omitted, they are written to a new directory in the cluster's shared storage. All other
models are returned as lazy DataFrames.
"""

from pyspark.sql import DataFrame, SparkSession

from loanloom.models.repayments import FLAG_COLUMNS
from loanloom.plans.warehouse import Warehouse
from loanloom.quality.checks import run_checks
from loanloom.quality.suite import STATUS_MAPPED


def stg_loan(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the latest version of each loan, with decimal amounts and normalized case."""
    return Warehouse(spark, source_dir)["stg_loan"]


def stg_loan_movement(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the loan status history, with one row per recorded change."""
    return Warehouse(spark, source_dir)["stg_loan_movement"]


def stg_disbursement(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return one row per disbursement attempt."""
    return Warehouse(spark, source_dir)["stg_disbursement"]


def stg_partner_loan(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each loan's latest link to its originating partner."""
    return Warehouse(spark, source_dir)["stg_partner_loan"]


def stg_fund(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return one row per lender commitment, with decimal amounts and funding ratios."""
    return Warehouse(spark, source_dir)["stg_fund"]


def stg_fund_record(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return one row per commitment settlement record."""
    return Warehouse(spark, source_dir)["stg_fund_record"]


def stg_insurance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each loan's latest insurance policy, with timestamps in UTC."""
    return Warehouse(spark, source_dir)["stg_insurance"]


def stg_individual(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the version history of individual customers, excluding unchanged versions."""
    return Warehouse(spark, source_dir)["stg_individual"]


def stg_company(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the version history of company customers with parsed founding dates, excluding unchanged versions."""
    return Warehouse(spark, source_dir)["stg_company"]


def stg_repayment_schedule(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return one row per scheduled installment, with decimal amounts."""
    return Warehouse(spark, source_dir)["stg_repayment_schedule"]


def stg_repayment(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return one row per payment received, with its business date."""
    return Warehouse(spark, source_dir)["stg_repayment"]


def stg_credit_assessment(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return one row per credit assessment."""
    return Warehouse(spark, source_dir)["stg_credit_assessment"]


def int_customer_versions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each customer's attributes and credit score, with a new version whenever either changes."""
    return Warehouse(spark, source_dir)["int_customer_versions"]


def int_loan_milestones(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each loan's earliest timestamp per stage, current status and closing time."""
    return Warehouse(spark, source_dir)["int_loan_milestones"]


def loan_borrower_at_request(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each loan's borrower version and credit score as of the request time."""
    return Warehouse(spark, source_dir)["loan_borrower_at_request"]


def loan_source_rollups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each loan's origination channel, disbursement bank, insurance flag, and funding and schedule totals."""
    return Warehouse(spark, source_dir)["loan_source_rollups"]


def loan_balance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each loan's paid, outstanding and written-off amounts."""
    return Warehouse(spark, source_dir)["loan_balance"]


def loan_first_payment_default(spark: SparkSession, source_dir: str) -> DataFrame:
    """Flag loans whose first installment was not fully paid within 30 days of its due date."""
    return Warehouse(spark, source_dir)["loan_first_payment_default"]


def loan_daily_arrears(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each loan's balances and days past due for every day it is on the book."""
    return Warehouse(spark, source_dir)["loan_daily_arrears"]


def loan_risk_indicators(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each disbursed loan's maximum days past due, early-delinquency flags and collections."""
    return Warehouse(spark, source_dir)["loan_risk_indicators"]


def borrower_repayment_behaviour(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each borrower's maximum and current days past due and on-time repayment rate."""
    return Warehouse(spark, source_dir)["borrower_repayment_behaviour"]


def int_repayment_allocation(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the FIFO allocation of payments to installments and return it without the flag columns."""
    return (
        Warehouse(spark, source_dir, output_dir)
        .store("int_repayment_allocation")
        .drop(*FLAG_COLUMNS)
    )


def dim_customer(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the SCD Type 2 customer dimension."""
    return Warehouse(spark, source_dir, output_dir).store("dim_customer")


def dim_loan_type(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the loan product dimension."""
    return Warehouse(spark, source_dir, output_dir).store("dim_loan_type")


def dim_movement_status(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the status dimension and warn about unmapped statuses."""
    warehouse = Warehouse(spark, source_dir, output_dir)
    statuses = warehouse.store("dim_movement_status")
    run_checks(warehouse, [STATUS_MAPPED])
    return statuses


def dim_partner(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the origination channel dimension."""
    return Warehouse(spark, source_dir, output_dir).store("dim_partner")


def fact_loan(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the loan fact table: one row per loan, from application to closure."""
    return Warehouse(spark, source_dir, output_dir).store("fact_loan")


def fact_loan_movement(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the status transition fact table, with the time spent in each status."""
    return Warehouse(spark, source_dir, output_dir).store("fact_loan_movement")


def fact_repayment_schedule(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the installment fact table: amount due, amount paid and date fully paid."""
    return Warehouse(spark, source_dir, output_dir).store("fact_repayment_schedule")


def fact_repayment(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the payment fact table: one row per payment allocation to an installment."""
    return Warehouse(spark, source_dir, output_dir).store("fact_repayment")


def fact_funding(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the commitment fact table: lender version, amount settled and current exposure."""
    return (
        Warehouse(spark, source_dir, output_dir)
        .keep("customer_history")
        .store("fact_funding")
    )


def fact_loan_daily_snapshot(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the daily snapshot: one row per loan per day on the book, with status and ageing."""
    return _store_from_shared_inputs(
        Warehouse(spark, source_dir, output_dir), "fact_loan_daily_snapshot"
    )


def mart_delinquency(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write portfolio quality metrics per day, loan type, partner and grade."""
    return Warehouse(spark, source_dir, output_dir).store("mart_delinquency")


def mart_loan_performance(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write volumes, outcomes, collections and early defaults per disbursement cohort."""
    return _store_from_shared_inputs(
        Warehouse(spark, source_dir, output_dir), "mart_loan_performance"
    )


def mart_customer_360(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write one row per current customer, with borrowing, repayment and lending metrics."""
    return _store_from_shared_inputs(
        Warehouse(spark, source_dir, output_dir), "mart_customer_360"
    )


def mart_credit_score_by_segment(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the average credit score and realised risk for four customer segmentations."""
    return _store_from_shared_inputs(
        Warehouse(spark, source_dir, output_dir), "mart_credit_score_by_segment"
    )


def _store_from_shared_inputs(warehouse: Warehouse, model_name: str) -> DataFrame:
    return warehouse.keep_shared([model_name]).store(model_name)
