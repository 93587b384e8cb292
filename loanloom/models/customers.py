"""Customer history (SCD Type 2): each change to a customer record or credit score creates a new version."""

from pyspark.sql import DataFrame

from loanloom.functions import BEGINNING_OF_TIME, END_OF_TIME, exprs, literal
from loanloom.models.lookups import UNKNOWN, upsert_static_members
from loanloom.models.staging import CUSTOMER_ATTRIBUTES
from loanloom.operators.asof import Events, History, as_of_join
from loanloom.operators.joins import lookup_join
from loanloom.operators.lineage import materialize
from loanloom.operators.measures import Lead, LastNonNull, RowNumber
from loanloom.operators.scans import SkewBranch, apply_with_skew_split
from loanloom.operators.skew import HotKeys
from loanloom.sources.skew import SourceSkew

UNKNOWN_CUSTOMER_KEY = f"{UNKNOWN}#1"

_RECORD_COLUMNS = (*CUSTOMER_ATTRIBUTES, "source_created_at", "source_updated_at")

_UNKNOWN_CUSTOMER = {
    "customer_key": UNKNOWN_CUSTOMER_KEY,
    "customer_id": UNKNOWN,
    "sequence_no": 1,
    "entity_type": "unknown",
    "customer_name": "Unknown customer",
    "is_borrower": False,
    "is_lender": False,
    "customer_role": "none",
    "source_created_at": BEGINNING_OF_TIME,
    "source_updated_at": BEGINNING_OF_TIME,
    "valid_from": BEGINNING_OF_TIME,
    "valid_to": END_OF_TIME,
    "is_current": True,
}


def customer_history(
    stg_customer: DataFrame, stg_credit_assessment: DataFrame, skew: SourceSkew
) -> DataFrame:
    """Build one numbered version per customer and change timestamp, with its surrogate key and validity period.

    Records and assessments are unioned into one timeline per customer. Forward-filling both gives the state
    at every timestamp in a single shuffle, without a self-join to earlier rows.
    """
    records = stg_customer.selectExpr(
        "customer_id",
        "source_updated_at AS event_ts",
        f"struct({', '.join(_RECORD_COLUMNS)}) AS new_record",
    )
    assessments = stg_credit_assessment.selectExpr(
        "customer_id",
        "assessed_at AS event_ts",
        "credit_assessment_id",
        "struct(credit_score, assessed_grade AS credit_grade) AS new_score",
    )

    def build_versions(events: DataFrame, branch: SkewBranch) -> DataFrame:
        filled_events = branch.scan(
            events,
            ["event_ts", "credit_assessment_id"],
            record=LastNonNull("new_record"),
            score=LastNonNull("new_score"),
            next_event_ts=Lead("event_ts"),
        )
        # Keep the last event per timestamp, since it reflects all changes made at that time.
        versions = filled_events.filter(
            "record IS NOT NULL AND NOT next_event_ts <=> event_ts"
        ).selectExpr("customer_id", "event_ts", "next_event_ts", "record.*", "score.*")
        return branch.scan(versions, ["event_ts"], position=RowNumber())

    events = records.unionByName(assessments, allowMissingColumns=True)
    if hot_keys := skew.hot_customers():
        events = materialize(events, "events")
    return apply_with_skew_split(
        events, ["customer_id"], hot_keys, build_versions
    ).selectExpr(
        "concat(customer_id, '#', position) AS customer_key",
        "CAST(position AS INT) AS sequence_no",
        "* EXCEPT (position, next_event_ts)",
        "IF(position = 1, least(event_ts, source_created_at), event_ts) AS valid_from",
        f"coalesce(next_event_ts, {literal(END_OF_TIME)}) AS valid_to",
        "next_event_ts IS NULL AS is_current",
    )


def int_customer_versions(customer_history: DataFrame) -> DataFrame:
    """Return each customer's attributes and credit score as of every timestamp at which either changed."""
    return customer_history.selectExpr(
        "customer_id",
        "event_ts",
        *_RECORD_COLUMNS,
        "credit_score",
        "credit_grade AS assessed_grade",
    )


def acquisition_channels(
    loan_applications: DataFrame, disbursement: DataFrame
) -> DataFrame:
    """Return the origination channel of each borrower's first disbursed loan."""
    first_disbursements = disbursement.groupBy("loan_id").agg(
        *exprs("min(created_at) AS paid_out_at")
    )
    return (
        loan_applications.join(first_disbursements, "loan_id")
        .groupBy(*exprs("borrower_customer_id AS customer_id"))
        .agg(
            *exprs(
                "min_by(origination_channel, struct(paid_out_at, loan_id)) AS origination_channel"
            )
        )
    )


def dim_customer(
    customer_history: DataFrame, acquisition_channels: DataFrame, skew: SourceSkew
) -> DataFrame:
    """Build the SCD Type 2 customer dimension, shared by borrowers and lenders."""
    versions = lookup_join(
        customer_history,
        acquisition_channels,
        "customer_id",
        skew.hot_customers(),
        salt="sequence_no",
    )
    dimension = versions.selectExpr(
        "customer_key",
        "customer_id",
        "sequence_no",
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
        "IF(is_borrower, IF(is_lender, 'both', 'borrower'), IF(is_lender, 'lender', 'none')) AS customer_role",
        "IF(is_lender, IF(entity_type = 'company', 'institutional', 'retail'), NULL) AS lender_type",
        "origination_channel",
        "identity_card_type",
        "credit_score",
        "credit_grade",
        "founded_date",
        "pic_name",
        "nib_number",
        "source_created_at",
        "source_updated_at",
        "valid_from",
        "valid_to",
        "is_current",
    )
    return upsert_static_members(dimension, "customer_id", _UNKNOWN_CUSTOMER)


def with_customer_version(
    events: Events,
    versions: DataFrame,
    key_column: str,
    hot_keys: HotKeys,
    range_partition: bool = False,
    **columns: str,
) -> DataFrame:
    """As-of join each event to its customer version, adding the surrogate key and the requested ``columns``.

    Events that predate their customer get the first version, and events with no matching customer get the
    unknown member's key.
    """
    known_versions = versions.filter(f"customer_id <> '{UNKNOWN}'")
    history = History(
        known_versions, "customer_id", since="IF(sequence_no = 1, NULL, valid_from)"
    )
    joined = as_of_join(
        events,
        history,
        {key_column: "customer_key", **columns},
        hot_keys,
        range_partition,
    )
    return joined.withColumn(
        key_column, *exprs(f"coalesce({key_column}, '{UNKNOWN_CUSTOMER_KEY}')")
    )
