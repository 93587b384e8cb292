"""Entry points that each compute one report from a directory of source tables."""

from pyspark.sql import DataFrame, SparkSession

from loanloom.analytics import (
    credit,
    delinquency,
    finance,
    lenders,
    networks,
    origination,
    payments,
    returns,
    revisions,
)
from loanloom.plans.catalog import get_input_tables
from loanloom.plans.warehouse import Warehouse


def calendar_daily_cash(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the date dimension and return it with the amounts due and received each day."""
    warehouse = Warehouse(spark, source_dir, output_dir)
    warehouse.store("dim_date")
    return warehouse.apply(payments.daily_cash)


def transfer_reconstruction(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each bank transfer with the payments, loans and installments it covers."""
    return Warehouse(spark, source_dir).apply(payments.transfers)


def repayment_reversal_netting(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return each payment net of reversals, and write unmatched reversals for follow-up."""
    warehouse = Warehouse(spark, source_dir, output_dir)
    warehouse.publish(
        "intake", "unabsorbed_reversals", warehouse.apply(payments.unabsorbed_reversals)
    )
    return warehouse.apply(payments.net_of_reversals).selectExpr(
        "repayment_id",
        "loan_id",
        "transfer_id",
        "paid_at",
        "paid_amount",
        "reversed_amount",
        "net_amount",
    )


def net_repayment_allocation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Allocate payments to installments net of reversals, so reversed amounts never count as paid."""
    warehouse = Warehouse(spark, source_dir)
    netted_warehouse = warehouse.variant(
        base_repayment=warehouse.apply(payments.payments_kept)
    )
    return netted_warehouse["int_repayment_allocation"].selectExpr(
        "repayment_id",
        "schedule_id",
        "loan_id",
        "installment_no",
        "paid_date",
        "allocated_amount",
    )


def delinquency_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Aggregate month-end portfolio quality for every combination of loan type, partner and grade."""
    return Warehouse(spark, source_dir).apply(delinquency.rollup)


def delinquency_roll_rates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute the rates at which loans move between ageing buckets, or close, between consecutive month ends."""
    return Warehouse(spark, source_dir).apply(delinquency.roll_rates)


def delinquency_projection(spark: SparkSession, source_dir: str) -> DataFrame:
    """Project the active portfolio twelve months ahead using the observed roll rates."""
    return Warehouse(spark, source_dir).apply(delinquency.projection)


def delinquency_episodes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each delinquency episode with its duration, severity and outcome."""
    return Warehouse(spark, source_dir).apply(delinquency.episodes)


def vintage_curves(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the share of each disbursement cohort ever 30 and 90 days past due, by months on book."""
    return Warehouse(spark, source_dir).apply(delinquency.vintage_curves)


def collections_worklist(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the top 50 borrowers per province by overdue amount on the reporting date."""
    return Warehouse(spark, source_dir).apply(delinquency.collections_worklist)


def approx_arrears_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate the monthly median and tail quantiles of days past due and overdue amounts."""
    return Warehouse(spark, source_dir).apply(delinquency.arrears_quantiles)


def origination_funnel(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return application counts per funnel stage and time to disbursement, by month and channel."""
    return Warehouse(spark, source_dir).apply(origination.funnel)


def borrower_history_at_request(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each application with the borrower's prior loans, write-offs and outstanding debt at request time."""
    return Warehouse(spark, source_dir).apply(origination.borrower_history_at_request)


def lender_portfolio(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each lender's commitments, exposure, non-performing exposure and concentration."""
    return (
        Warehouse(spark, source_dir)
        .keep_shared(get_input_tables(lenders.portfolio))
        .apply(lenders.portfolio)
    )


def lender_cash_distribution(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each lender's monthly share of the principal and interest collected."""
    return Warehouse(spark, source_dir).apply(lenders.cash_distribution)


def approx_active_lenders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate distinct lenders and loans per month, and distinct lenders over the trailing twelve months."""
    return Warehouse(spark, source_dir).apply(lenders.active_lenders)


def approx_dominant_lenders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the lenders that account for at least one percent of a quarter's commitments."""
    return Warehouse(spark, source_dir).apply(lenders.dominant_lenders)


def credit_grade_migration(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute customer migration between credit grades for each half year."""
    return Warehouse(spark, source_dir).apply(credit.grade_migration)


def credit_score_discrimination(spark: SparkSession, source_dir: str) -> DataFrame:
    """Measure how well the credit score separates first payment defaults from good loans, per loan type."""
    return Warehouse(spark, source_dir).apply(credit.score_discrimination)


def linked_customer_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Assign each customer to a group of accounts connected by shared emails or phone numbers."""
    return Warehouse(spark, source_dir).apply(networks.linked_groups)


def default_exposure_chains(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the customers exposed to a write-off through the funding network, with their distance from it."""
    return (
        Warehouse(spark, source_dir)
        .keep("loan_lifecycle")
        .apply(networks.exposure_chains)
    )


def loan_realised_yield(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute the realised annual rate of return for each closed loan."""
    return Warehouse(spark, source_dir).apply(returns.realised_yield)


def loan_book_rollforward(spark: SparkSession, source_dir: str) -> DataFrame:
    """Reconcile monthly opening and closing principal through additions, repayments, write-offs and waivers."""
    return Warehouse(spark, source_dir).apply(finance.book_rollforward)


def partner_commission_accrual(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute each partner's monthly commission on the principal of the loans it referred."""
    return Warehouse(spark, source_dir).apply(finance.commission_accrual)


def maturity_ladder(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the remaining amounts due on active loans, by due month and ageing bucket."""
    return Warehouse(spark, source_dir).apply(finance.maturity_ladder)


def write_off_recoveries(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return monthly gross write-offs and their subsequent recoveries."""
    return Warehouse(spark, source_dir).apply(finance.write_off_recoveries)


def credit_score_stability(spark: SparkSession, source_dir: str) -> DataFrame:
    """Measure quarter-over-quarter drift in applicants' credit scores."""
    return Warehouse(spark, source_dir).apply(credit.score_stability)


def related_party_funding(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return loans funded in part by their own borrower or by an account linked to the borrower."""
    return Warehouse(spark, source_dir).apply(networks.related_party_funding)


def delinquency_as_reported(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compare month-end portfolio quality as known at the time with the figures revised by late-arriving data."""
    return Warehouse(spark, source_dir).apply(revisions.delinquency_as_reported)
