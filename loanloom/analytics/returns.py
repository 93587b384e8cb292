"""Realised returns on loans."""

from pyspark.sql import DataFrame

from loanloom.functions import DAYS_PER_YEAR, continuous_yield, exprs


def realised_yield(loan_lifecycle: DataFrame, stg_repayment: DataFrame) -> DataFrame:
    """Compute each closed loan's continuously compounded annual return from its actual payment dates.

    Payments are summed per day before ``collect_list``, limiting each loan's array to one cash flow per day.
    Payments on or before the disbursement date are treated as made one day after it, which guarantees a unique rate.
    """
    daily_payments = (
        stg_repayment.filter("paid_amount > 0")
        .groupBy("loan_id", "paid_date")
        .agg(*exprs("count(*) AS payments", "sum(paid_amount) AS amount"))
    )
    loan_payments = daily_payments.groupBy("loan_id").agg(
        *exprs(
            "sum(payments) AS payments",
            "sum(amount) AS paid_amount",
            "sort_array(collect_list(struct(paid_date, CAST(amount AS DOUBLE) AS amount))) AS days",
        )
    )
    closed_loans = loan_lifecycle.filter(
        "nominal_loan > 0 AND disbursed_at IS NOT NULL AND closed_at IS NOT NULL"
    )
    flows_expr = f"""transform(days, day -> struct(
        greatest(datediff(day.paid_date, disbursed_date), 1) / {DAYS_PER_YEAR} AS years,
        ln(day.amount / nominal_loan) AS log_share))"""
    loans = closed_loans.join(loan_payments, "loan_id").selectExpr(
        "loan_id", "payments", "paid_amount", f"{flows_expr} AS flows"
    )
    return loans.selectExpr(
        "* EXCEPT (flows)", f"{continuous_yield('flows')} AS annual_yield"
    )
