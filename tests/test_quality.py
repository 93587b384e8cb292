"""Test that data quality checks pass on a valid build and fail on corrupted tables."""

import logging

import pytest

from loanloom import Warehouse
from loanloom.quality.checks import run_checks
from loanloom.quality.queries import audit_customer_versions
from loanloom.quality.suite import data_checks
from tests.sources import make_assessment, make_customer, make_loan, write_sources
from tests.support import collect_sorted_rows


@pytest.fixture(scope="module")
def sound(spark, tmp_path_factory):
    """Return a valid warehouse with three versions of one customer and a loan that references the second."""
    sources = write_sources(
        tmp_path_factory.mktemp("sources"),
        customer_master=[make_customer("C1", "2026-01-01")],
        credit_assessment=[
            make_assessment("C1", "2026-02-01", 500),
            make_assessment("C1", "2026-03-01", 600),
        ],
        loan=[make_loan("L", "2026-02-10")],
    )
    return Warehouse(spark, sources).keep("dim_customer", "fact_loan")


def get_failed_checks(warehouse, dimension_df):
    modified_warehouse = warehouse.variant(
        dim_customer=dimension_df, fact_loan=warehouse["fact_loan"]
    )
    checks = [
        check
        for check in data_checks(warehouse.params)
        if "dim_customer" in check.inputs
    ]
    return {
        result.check.name: result.violations
        for result in run_checks(modified_warehouse, checks)
        if result.violations
    }


def test_valid_dimension_passes_checks(sound):
    assert get_failed_checks(sound, sound["dim_customer"]) == {}


def test_missing_version_causes_gap_and_orphan_reference(sound):
    failures = get_failed_checks(
        sound, sound["dim_customer"].filter("customer_key <> 'C1#2'")
    )
    assert failures == {
        "versions_contiguous": 1,
        "orphan_references": 1,
        "no_fanout": 1,
    }


def test_double_load_causes_duplicate_keys_and_join_fanout(sound):
    failures = get_failed_checks(
        sound,
        sound["dim_customer"].union(sound["dim_customer"].filter("sequence_no > 1")),
    )
    assert failures == {
        "unique_keys": 2,
        "versions_contiguous": 2,
        "one_current_version": 1,
        "no_fanout": 1,
    }


def test_null_valid_to_fails_required_column_and_contiguity_checks(sound):
    dimension_df = sound["dim_customer"].selectExpr(
        "* EXCEPT (valid_to)", "IF(sequence_no = 2, NULL, valid_to) valid_to"
    )
    assert get_failed_checks(sound, dimension_df) == {
        "required_columns": 1,
        "versions_contiguous": 1,
    }


def test_audit_flags_invalid_customer_and_logs_error(sound, caplog):
    audit_df = audit_customer_versions(
        sound.variant(
            dim_customer=sound["dim_customer"].filter("customer_key <> 'C1#3'")
        )
    )
    assert collect_sorted_rows(audit_df) == [
        ("C1", 2, 0, 0, False),
        ("UNKNOWN", 1, 1, 0, True),
    ]
    assert [record.levelno for record in caplog.records] == [logging.ERROR]
