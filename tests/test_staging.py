"""Test the staging cleaning rules against hand-written expected values. All personal data is synthetic."""

from datetime import date
from decimal import Decimal

import pytest

from loanloom import Warehouse
from tests.sources import (
    parse_timestamp,
    make_customer,
    make_loan,
    make_payment,
    make_timestamped_row,
    write_sources,
)
from tests.support import collect_sorted_rows


@pytest.fixture
def staged(spark, tmp_path):
    """Return a function that builds a model from the given source rows and collects the selected columns."""

    def collect_model_rows(model, columns, **tables):
        return collect_sorted_rows(
            Warehouse(spark, write_sources(tmp_path, **tables))[model].select(
                *columns.split()
            )
        )

    return collect_model_rows


def test_trims_spaces_from_company_name_contact_person_and_email(staged):
    padded = {
        "name": " Acme\t ",
        "pic_name": "  Bo Li ",
        "email": " HQ@Example.org ",
        "nib_number": " 007",
    }
    rows = staged(
        "stg_company",
        "customer_name pic_name email nib_number founded_date source_updated_at",
        customer_master=[
            make_customer(
                "C", "2025-01-01 06:00", "company", founded="03/2005", **padded
            )
        ],
    )
    assert rows == [
        (
            "Acme\t",
            "Bo Li",
            "hq@example.org",
            " 007",
            date(2005, 3, 1),
            parse_timestamp("2024-12-31 23:00"),
        )
    ]


def test_drops_consecutive_duplicate_versions_after_cleaning(staged):
    names = ["Bo", " Bo ", "Cy", "Bo", None, ""]
    versions = [
        make_customer("C", f"2025-01-0{day} 07:00", "company", pic_name=name)
        for day, name in enumerate(names, 1)
    ]
    rows = staged(
        "stg_company", "source_updated_at pic_name", customer_master=versions * 2
    )
    assert [(updated_at.day, name) for updated_at, name in rows] == [
        (1, "Bo"),
        (3, "Cy"),
        (4, "Bo"),
        (5, None),
    ]


def test_detects_changes_separately_per_entity_type(staged):
    entity_types = ["individual", "company", "individual"]
    versions = [
        make_customer("C", f"2025-01-0{day} 07:00", entity_type, name="Ana")
        for day, entity_type in enumerate(entity_types, 1)
    ]
    rows = staged(
        "int_customer_versions", "event_ts entity_type", customer_master=versions
    )
    assert rows == [
        (parse_timestamp("2025-01-01"), "individual"),
        (parse_timestamp("2025-01-02"), "company"),
    ]


def test_company_columns_are_null_for_individuals(staged):
    version = make_customer(
        "C",
        "2025-01-01",
        founded="2005",
        pic_name="Bo",
        nib_number="7",
        identity_card_type="ktp ",
    )
    rows = staged(
        "stg_individual",
        "founded_date pic_name nib_number identity_card_type",
        customer_master=[version],
    )
    assert rows == [(None, None, None, "KTP ")]


def test_loan_version_ties_are_broken_by_raw_columns_in_schema_order(staged):
    versions = [
        make_loan("L", "2025-01-01", tenor=24, grade="E"),
        make_loan(
            "L", "2025-01-02", tenor=None, grade="e", repayment_mode="installment"
        ),
        make_loan("L", "2025-01-02", tenor=6, grade="B", repayment_mode="installment"),
        make_loan("L", "2025-01-02", tenor=6, grade="a ", movement_status_id=10),
    ]
    rows = staged(
        "stg_loan",
        "tenor_months grade repayment_mode source_movement_id",
        loan=versions,
    )
    assert rows == [(6, "A ", None, "10")]


def test_keeps_latest_policy_and_converts_local_time_to_utc(staged):
    policies = [
        make_timestamped_row(
            "2025-01-01 03:00", id="old", loan_id="L", status="in_force"
        ),
        make_timestamped_row(
            "2025-02-01 03:00",
            id="new",
            loan_id="L",
            status="LAPSED ",
            premium=float("inf"),
        ),
    ]
    rows = staged(
        "stg_insurance",
        "insurance_id insurance_status premium_amount insured_at",
        insurance=policies,
    )
    assert rows == [("new", "lapsed ", None, parse_timestamp("2025-01-31 20:00"))]


def test_payments_are_deduplicated_dated_in_local_time_and_rounded_half_up(staged):
    repayments = [
        make_payment("P1", "L", "2025-01-01 16:59:59.999999", 0.0000005),
        make_payment("P2", "L", "2025-01-01 17:00", -2),
    ]
    rows = staged(
        "stg_repayment", "repayment_id paid_date paid_amount", repayment=repayments * 3
    )
    assert rows == [
        ("P1", date(2025, 1, 1), Decimal("0.000001")),
        ("P2", date(2025, 1, 2), -2),
    ]
