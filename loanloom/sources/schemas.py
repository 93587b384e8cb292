"""Explicit schemas for the source tables. Schema inference is never used."""

from pyspark.sql import DataFrame, SparkSession

from loanloom.sources.swaps import DirectorySwap

_AUDIT_COLUMNS = "created_at timestamp_ntz, updated_at timestamp_ntz"

SOURCE_SCHEMAS = {
    "loan": (
        "loan_id string, borrower_account_id string, loan_type_id string, tenor int, nominal_request double, "
        f"nominal_loan double, grade string, repayment_mode string, movement_status_id int, {_AUDIT_COLUMNS}"
    ),
    "loan_movement": f"id string, loan_id string, movement_id string, {_AUDIT_COLUMNS}",
    "disbursement": (
        "id string, loan_id string, bank_id string, disbursement_method string, status string, "
        f"approver_id string, escrow_id string, {_AUDIT_COLUMNS}"
    ),
    "partner_loan": (
        "id string, loan_id string, loan_reference_id string, partner_id string, "
        f"partner_commission_pa double, {_AUDIT_COLUMNS}"
    ),
    "insurance": f"id string, loan_id string, premium double, vendor string, status string, {_AUDIT_COLUMNS}",
    "fund": (
        "id string, loan_id string, lender_account_id string, nominal double, fund_ratio double, "
        f"status string, {_AUDIT_COLUMNS}"
    ),
    "fund_record": (
        f"id string, funding_id string, amount double, is_settled boolean, is_signed boolean, {_AUDIT_COLUMNS}"
    ),
    "repayment_schedule": (
        "id string, loan_id string, installment_no int, due_date date, due_principal double, "
        "due_interest double, due_amount double"
    ),
    "repayment": (
        "id string, loan_id string, transfer_id string, paid_at timestamp_ntz, amount double, "
        "payment_channel string, posted_at timestamp_ntz"
    ),
    "customer_master": (
        "id string, entity_type string, name string, email string, phone_number string, country_id string, "
        "province_id string, city_id string, district_id string, is_borrower boolean, is_lender boolean, "
        f"identity_card_type string, founded string, pic_name string, nib_number string, {_AUDIT_COLUMNS}"
    ),
    "credit_assessment": "id string, customer_id string, assessed_at timestamp_ntz, credit_score int, grade string",
    "code_lookup": (
        "code_set string, code string, label string, category string, lifecycle_order int, "
        f"is_terminal boolean, is_active_book boolean, {_AUDIT_COLUMNS}"
    ),
}

# Sources with timestamps in local time. All others use UTC.
LOCAL_TIME_SOURCES = ("insurance", "customer_master")


def source_path(source_dir: str, name: str) -> str:
    """Return the path of a source table, which may be a single Parquet file or a directory."""
    return f"{source_dir}/{name}.parquet"


def read_source(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read a source table with its declared schema, using the last committed version after an interrupted load."""
    return spark.read.schema(SOURCE_SCHEMAS[name]).parquet(
        DirectorySwap(spark, source_path(source_dir, name)).last_good()
    )


def stream_source(
    spark: SparkSession, source_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a source table's directory, including subdirectories, as a file stream."""
    reader = spark.readStream.schema(SOURCE_SCHEMAS[name]).option(
        "recursiveFileLookup", True
    )
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source_path(source_dir, name))
