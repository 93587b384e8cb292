"""Graph reports on customers linked by shared contact details or lending relationships."""

from pyspark.sql import DataFrame

from loanloom.functions import exprs, sum_or_zero
from loanloom.models.funding import with_loan_columns
from loanloom.operators.graph import connected_components, find_nearest_sources
from loanloom.operators.joins import lookup_join
from loanloom.operators.lineage import materialize
from loanloom.operators.skew import HotKeys
from loanloom.sources.skew import SourceSkew


def linked_groups(
    customer_master: DataFrame, placeholder_beyond: int = 20
) -> DataFrame:
    """Group customers into connected components based on any email or phone number they have ever shared.

    Contacts shared by more than ``placeholder_beyond`` customers are treated as placeholders and ignored.
    """
    contacts_expr = "stack(2, 'email', lower(trim(email)), 'phone', phone_number) AS (kind, contact)"
    contacts = (
        customer_master.selectExpr("id", contacts_expr)
        .filter("contact <> ''")
        .distinct()
    )
    by_contact = "PARTITION BY kind, contact"
    # One row over the threshold is enough to detect a placeholder, so Spark can drop the rest before the shuffle.
    capped_contacts = contacts.selectExpr(
        "*", f"row_number() OVER ({by_contact} ORDER BY id) AS place"
    ).filter(f"place <= {placeholder_beyond + 1}")
    # Linking each customer to the lowest id with the same contact connects them all without generating every pair.
    edges = capped_contacts.selectExpr(
        "id AS src",
        f"min(id) OVER ({by_contact}) AS dst",
        f"count(*) OVER ({by_contact}) AS holders",
    ).filter(f"holders <= {placeholder_beyond}")
    customers = customer_master.selectExpr("id AS node").distinct()
    return customers.join(connected_components(edges), "node", "left").selectExpr(
        "node AS customer_id",
        "coalesce(component, node) AS group_id",
        "coalesce(size, 1) AS group_size",
    )


def exposure_chains(
    loan_lifecycle: DataFrame, stg_fund: DataFrame, skew: SourceSkew
) -> DataFrame:
    """Find customers directly or transitively exposed to a write-off by traversing borrower-to-lender edges."""
    loans = loan_lifecycle.filter("current_status_name IN ('disbursed', 'written_off')")
    borrowers = loans.selectExpr("loan_id", "borrower_customer_id")
    edges = lookup_join(
        stg_fund,
        borrowers,
        "loan_id",
        skew.hot_keys(fund="loan_id"),
        salt="fund_id",
        how="inner",
    )
    defaulters = loans.filter("current_status_name = 'written_off'").selectExpr(
        "borrower_customer_id AS node"
    )
    reachable = find_nearest_sources(
        edges.selectExpr("borrower_customer_id AS src", "lender_customer_id AS dst"),
        defaulters,
    )
    return reachable.selectExpr(
        "node AS customer_id", "hops", "source AS nearest_source_id"
    )


def related_party_funding(
    customer_master: DataFrame,
    stg_loan: DataFrame,
    stg_fund: DataFrame,
    skew: SourceSkew,
) -> DataFrame:
    """Find loans funded at least partly by their own borrower or by an account in the same linked group.

    Related-party funding inflates apparent demand for a loan without transferring any risk from the borrower.
    """
    groups = materialize(
        linked_groups(customer_master).filter("group_size > 1").drop("group_size"),
        "groups",
    )

    def with_group_id(
        df: DataFrame, role: str, hot_keys: HotKeys, salt: str
    ) -> DataFrame:
        join_key = f"{role}_customer_id"
        joined = lookup_join(
            df, groups.toDF(join_key, "group_id"), join_key, hot_keys, salt=salt
        )
        return joined.selectExpr(
            "* EXCEPT (group_id)", f"coalesce(group_id, {join_key}) AS {role}_group_id"
        )

    borrowers = stg_loan.select("loan_id", "borrower_customer_id")
    loans = with_group_id(
        borrowers, "borrower", skew.hot_keys(loan="borrower_account_id"), salt="loan_id"
    )
    funding = with_loan_columns(stg_fund, loans, skew)
    commitments = with_group_id(
        funding, "lender", skew.hot_keys(fund="lender_account_id"), salt="fund_id"
    )
    is_related = "lender_group_id = borrower_group_id"
    totals = commitments.groupBy(
        "loan_id", "borrower_customer_id", "borrower_group_id"
    ).agg(
        *exprs(
            "count(*) AS commitments",
            f"count_if({is_related}) AS related_commitments",
            f"{sum_or_zero('committed_amount')} AS committed_amount",
            f"{sum_or_zero('committed_amount', is_related)} AS related_amount",
        )
    )
    return totals.filter("related_commitments > 0")
