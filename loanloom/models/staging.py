"""Staging models: deduplicate records, cast amounts to decimals, normalize case and convert timestamps to UTC.

Event tables have at-least-once delivery, so rows with the same id are duplicates. Versioned tables keep either
the latest version of each entity or, for customers, every version with a change. A ``base_`` view is cleaned but
not deduplicated, so a consumer can deduplicate it in a shuffle that it needs anyway. The large event tables can
be built with ``for_keeping``, which lets several consumers reuse them without materializing a full copy.
"""

from pyspark.sql import DataFrame

from loanloom.functions import amount, local_date, parse_loose_date, to_utc
from loanloom.operators.dedupe import drop_copies, drop_unchanged, get_latest_per_key
from loanloom.params import Params
from loanloom.sources.skew import SourceSkew

CUSTOMER_ATTRIBUTES = (
    "entity_type",
    "customer_name",
    "email",
    "phone_number",
    "country_id",
    "province_id",
    "city_id",
    "district_id",
    "is_borrower",
    "is_lender",
    "identity_card_type",
    "founded_date",
    "pic_name",
    "nib_number",
)


def get_latest_loan_versions(df: DataFrame) -> DataFrame:
    """Return the most recently updated row per loan, breaking ties by the greatest values in the other columns."""
    return get_latest_per_key(df, ["loan_id"], ["updated_at"])


def stg_loan(loan: DataFrame) -> DataFrame:
    """Return the latest version of each loan, with its status id cast to string to match the code lookup."""
    return get_latest_loan_versions(loan).selectExpr(
        "loan_id",
        "borrower_account_id AS borrower_customer_id",
        "loan_type_id",
        "tenor AS tenor_months",
        f"{amount('nominal_request')} AS nominal_request",
        f"{amount('nominal_loan')} AS nominal_loan",
        "upper(grade) AS grade",
        "lower(repayment_mode) AS repayment_mode",
        "CAST(movement_status_id AS STRING) AS source_movement_id",
        "created_at AS requested_at",
        "updated_at AS source_updated_at",
    )


def stg_loan_movement(
    loan_movement: DataFrame, skew: SourceSkew, for_keeping: bool = False
) -> DataFrame:
    """Return one row per recorded status change."""
    deduped_df = drop_copies(
        loan_movement,
        "id",
        "loan_id",
        skew.hot_keys(loan_movement="loan_id"),
        for_keeping,
    )
    return deduped_df.selectExpr(
        "id AS loan_movement_id",
        "loan_id",
        "movement_id",
        "created_at AS moved_at",
        "updated_at AS source_updated_at",
    )


def stg_movement_status(code_lookup: DataFrame) -> DataFrame:
    """Return the source system's statuses, with descriptions normalized to match the status map."""
    return code_lookup.filter("code_set = 'movement_status'").selectExpr(
        "code AS movement_id",
        "lower(trim(label)) AS source_description",
        "created_at AS source_created_at",
        "updated_at AS source_updated_at",
    )


def stg_disbursement(disbursement: DataFrame, skew: SourceSkew) -> DataFrame:
    """Return one row per loan disbursement attempt."""
    deduped_df = drop_copies(
        disbursement, "id", "loan_id", skew.hot_keys(disbursement="loan_id")
    )
    return deduped_df.selectExpr(
        "id AS disbursement_id",
        "loan_id",
        "bank_id",
        "lower(disbursement_method) AS disbursement_method",
        "lower(status) AS disbursement_status",
        "approver_id",
        "escrow_id",
        "created_at AS disbursed_at",
        "updated_at AS source_updated_at",
    )


def stg_partner_loan(partner_loan: DataFrame) -> DataFrame:
    """Return the latest mapping of each loan to its originating partner."""
    return get_latest_loan_versions(partner_loan).selectExpr(
        "id AS partner_loan_id",
        "loan_id",
        "loan_reference_id",
        "partner_id",
        f"{amount('partner_commission_pa')} AS partner_commission_pa",
        "created_at AS mapped_at",
        "updated_at AS source_updated_at",
    )


def stg_insurance(insurance: DataFrame, params: Params) -> DataFrame:
    """Return the latest insurance policy per loan, with local timestamps converted to UTC."""
    return get_latest_loan_versions(insurance).selectExpr(
        "id AS insurance_id",
        "loan_id",
        f"{amount('premium')} AS premium_amount",
        "vendor AS insurance_vendor",
        "lower(status) AS insurance_status",
        f"{to_utc('created_at', params.utc_offset_hours)} AS insured_at",
        f"{to_utc('updated_at', params.utc_offset_hours)} AS source_updated_at",
    )


def base_fund(fund: DataFrame) -> DataFrame:
    """Return lender commitments with decimal amounts and ratios, without deduplicating."""
    return fund.selectExpr(
        "id AS fund_id",
        "loan_id",
        "lender_account_id AS lender_customer_id",
        f"{amount('nominal')} AS committed_amount",
        f"{amount('fund_ratio')} AS fund_ratio",
        "lower(status) AS fund_status",
        "created_at AS funded_at",
        "updated_at AS source_updated_at",
    )


def stg_fund(
    base_fund: DataFrame, skew: SourceSkew, for_keeping: bool = False
) -> DataFrame:
    """Return one row per lender commitment to a loan."""
    return drop_copies(
        base_fund, "fund_id", "loan_id", skew.hot_keys(fund="loan_id"), for_keeping
    )


def stg_fund_record(
    fund_record: DataFrame, skew: SourceSkew, for_keeping: bool = False
) -> DataFrame:
    """Return one row per full or partial settlement of a commitment."""
    deduped_df = drop_copies(
        fund_record,
        "id",
        "funding_id",
        skew.hot_keys(fund_record="funding_id"),
        for_keeping,
    )
    return deduped_df.selectExpr(
        "id AS fund_record_id",
        "funding_id AS fund_id",
        f"{amount('amount')} AS amount",
        "is_settled",
        "is_signed",
        "created_at AS recorded_at",
        "updated_at AS source_updated_at",
    )


def base_repayment_schedule(repayment_schedule: DataFrame) -> DataFrame:
    """Return scheduled installments with decimal amounts, without deduplicating."""
    return repayment_schedule.selectExpr(
        "id AS schedule_id",
        "loan_id",
        "installment_no",
        "due_date",
        *(
            f"{amount(column)} AS {column}"
            for column in ("due_principal", "due_interest", "due_amount")
        ),
    )


def stg_repayment_schedule(
    base_repayment_schedule: DataFrame, skew: SourceSkew, for_keeping: bool = False
) -> DataFrame:
    """Return one row per scheduled installment."""
    hot_keys = skew.hot_keys(repayment_schedule="loan_id")
    return drop_copies(
        base_repayment_schedule, "schedule_id", "loan_id", hot_keys, for_keeping
    )


def base_repayment(repayment: DataFrame, params: Params) -> DataFrame:
    """Return received payments with decimal amounts and local business dates, without deduplicating."""
    return repayment.selectExpr(
        "id AS repayment_id",
        "transfer_id",
        "loan_id",
        "paid_at",
        f"{local_date('paid_at', params.utc_offset_hours)} AS paid_date",
        f"{amount('amount')} AS paid_amount",
        "lower(payment_channel) AS payment_channel",
    )


def stg_repayment(
    base_repayment: DataFrame, skew: SourceSkew, for_keeping: bool = False
) -> DataFrame:
    """Return one row per payment received."""
    return drop_copies(
        base_repayment,
        "repayment_id",
        "loan_id",
        skew.hot_keys(repayment="loan_id"),
        for_keeping,
    )


def stg_credit_assessment(credit_assessment: DataFrame, skew: SourceSkew) -> DataFrame:
    """Return one row per customer credit assessment."""
    deduped_df = drop_copies(
        credit_assessment,
        "id",
        "customer_id",
        skew.hot_keys(credit_assessment="customer_id"),
    )
    return deduped_df.selectExpr(
        "id AS credit_assessment_id",
        "customer_id",
        "assessed_at",
        "credit_score",
        "upper(grade) AS assessed_grade",
    )


def stg_customer(
    customer_master: DataFrame, params: Params, skew: SourceSkew
) -> DataFrame:
    """Conform both customer masters to one schema and drop versions that are unchanged within their master."""
    versions_df = customer_master.filter(
        "entity_type IN ('individual', 'company')"
    ).selectExpr(
        "id AS customer_id",
        "entity_type",
        "trim(name) AS customer_name",
        "lower(trim(email)) AS email",
        "phone_number",
        "country_id",
        "province_id",
        "city_id",
        "district_id",
        "is_borrower",
        "is_lender",
        "upper(identity_card_type) AS identity_card_type",
        f"IF(entity_type = 'company', {parse_loose_date('founded')}, NULL) AS founded_date",
        "IF(entity_type = 'company', trim(pic_name), NULL) AS pic_name",
        "IF(entity_type = 'company', nib_number, NULL) AS nib_number",
        f"{to_utc('created_at', params.utc_offset_hours)} AS source_created_at",
        f"{to_utc('updated_at', params.utc_offset_hours)} AS source_updated_at",
    )
    # entity_type is a tracked attribute, so a customer's first version in the second master is always a change.
    order_by = ["entity_type", "source_updated_at"]
    return drop_unchanged(
        versions_df,
        ["customer_id"],
        order_by,
        CUSTOMER_ATTRIBUTES,
        skew.hot_keys(customer_master="id"),
    )


def stg_individual(
    customer_master: DataFrame, params: Params, skew: SourceSkew
) -> DataFrame:
    """Return the change history of individual customers."""
    return stg_customer(
        customer_master.filter("entity_type = 'individual'"), params, skew
    )


def stg_company(
    customer_master: DataFrame, params: Params, skew: SourceSkew
) -> DataFrame:
    """Return the change history of company customers."""
    return stg_customer(customer_master.filter("entity_type = 'company'"), params, skew)
