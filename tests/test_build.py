"""Tests for build order, quality gates, resuming builds and the CLI."""

import logging
from datetime import date

import pytest

from loanloom import Params, Warehouse
from loanloom.cli import main
from loanloom.plans.catalog import MODELS, find_reused_models
from loanloom.quality.suite import checks_for_models
from loanloom.sources.schemas import SOURCE_SCHEMAS
from tests.sources import (
    make_customer,
    append_source_file,
    make_installment,
    make_loan,
    make_movement,
    make_payment,
    make_timestamped_row,
    write_sources,
)
from tests.support import collect_sorted_rows


@pytest.fixture
def sources(tmp_path):
    """Write sources for one valid loan. The missing disbursement record and unmapped statuses only cause warnings."""
    return write_sources(
        tmp_path / "sources",
        customer_master=[make_customer("C1", "2026-01-01")],
        loan=[make_loan("L", "2026-08-01", loan_type_id="T1", movement_status_id=6)],
        loan_movement=[make_movement("L", "disbursed", "2026-08-15")],
        repayment_schedule=[make_installment("L", 1, "2026-08-18", 1000)],
        repayment=[make_payment("P", "L", "2026-08-19", 400)],
        fund=[
            make_timestamped_row(
                "2026-08-10",
                id="F",
                loan_id="L",
                lender_account_id="C1",
                nominal=1000.0,
                fund_ratio=1.0,
            )
        ],
    )


@pytest.fixture
def output(tmp_path):
    return tmp_path / "output"


def test_catalog_is_topologically_sorted_by_model_and_check_dependencies():
    positions = {name: i for i, name in enumerate([*SOURCE_SCHEMAS, *MODELS])}
    for name, model in MODELS.items():
        assert all(
            positions[dependency] < positions[name]
            for dependency in (*model.inputs, *model.gated_by)
        )
    for check in checks_for_models(MODELS, Params()):
        assert all(
            positions[dependency] <= positions[check.model]
            for dependency in check.inputs
        )


class FailingAllocationWarehouse(Warehouse):
    def store(self, name, **metadata):
        if name == "int_repayment_allocation":
            self[name].union(self[name]).write.parquet(
                self.table(name).path, mode="overwrite"
            )
            raise InterruptedError
        return super().store(name, **metadata)


def test_downstream_model_reads_stored_input_after_write_and_overwrite(
    spark, sources, output
):
    warehouse = Warehouse(spark, sources, str(output))
    expected = collect_sorted_rows(warehouse["loan_balance"])
    for _ in range(2):
        stored = warehouse.store("int_repayment_allocation")
        assert set(stored.inputFiles()) <= set(warehouse["loan_balance"].inputFiles())
        assert collect_sorted_rows(warehouse["loan_balance"]) == expected


def test_find_reused_models_skips_dependencies_of_materialized_tables():
    tables = ["dim_customer", "fact_loan", "fact_repayment", "fact_funding"]
    assert "loan_applications" in find_reused_models(tables)
    assert (
        find_reused_models(
            tables[2:], at_hand={"int_repayment_allocation", *tables[:2]}
        )
        == []
    )


def test_cli_runs_build_incremental_loads_and_checks(spark, sources, output, setting):
    setting("spark.sql.session.timeZone", "UTC")
    dir_args = [sources, str(output)]
    build_args = ["--select", "fact_loan_daily_snapshot", "--register", "cli_"]
    assert main(["build", *dir_args, *build_args, "--as-of", "2026-08-19"]) == 0
    snapshot_stats = spark.sql(
        "SELECT count(*), max(snapshot_date) FROM cli_warehouse.fact_loan_daily_snapshot"
    )
    assert collect_sorted_rows(snapshot_stats) == [(5, date(2026, 8, 19))]

    def run_check_command():
        exit_status = main(["check", *dir_args])
        report = spark.read.parquet(str(output / "quality" / "report"))
        return exit_status, {
            row.check_name for row in report.filter("status = 'error'").collect()
        }

    # The checks detect a payment missing from the stored tables. A restatement brings all of them up to date;
    # after an upsert, the snapshot still needs restating.
    append_source_file(
        sources, "repayment", [make_payment("Q", "L", "2026-08-20", 100)]
    )
    assert run_check_command() == (1, {"allocation_lossless"})
    assert main(["restate", *dir_args, "--days", "3"]) == 0
    assert run_check_command() == (0, set())
    append_source_file(
        sources, "repayment", [make_payment("R", "L", "2026-08-21", 100)]
    )
    assert main(["upsert", *dir_args, "--since", "2026-08-21"]) == 0
    assert run_check_command() == (1, {"snapshot_reconciliation"})
    assert main(["restate", *dir_args, "--days", "1"]) == 0
    assert run_check_command() == (0, set())


def test_cli_writes_reports_and_scores_for_any_as_of_date(
    spark, sources, output, setting
):
    setting("spark.sql.session.timeZone", "UTC")
    dir_args = [sources, str(output)]
    assert (
        main(
            [
                "report",
                *dir_args,
                "maturity_ladder",
                "delinquency_episodes",
                "--as-of",
                "2026-08-17",
            ]
        )
        == 0
    )
    assert main(["fit", *dir_args, "borrower_segments"]) == 0

    reports = {
        path.name: collect_sorted_rows(spark.read.parquet(str(path)))
        for path in (output / "reports").iterdir()
    }
    assert reports == {
        "maturity_ladder": [(date(2026, 8, 1), "current", 1, 1000)],
        "delinquency_episodes": [],
        "borrower_segments": [("C1", 0)],
    }


def test_cli_validates_payments_and_applies_remap_to_stored_facts(
    spark, sources, output, setting
):
    setting("spark.sql.session.timeZone", "UTC")
    dir_args = [sources, str(output)]
    edits_path = output.parent / "edits.csv"
    append_source_file(
        sources, "loan_movement", [make_movement("L", "9", "2026-08-20")]
    )
    append_source_file(
        sources, "repayment", [make_payment("stray", "no such loan", "2026-08-20", 5)]
    )
    edits_path.write_text(
        "code,label,lifecycle_order,is_terminal,is_active_book\non hold,written_off,8,true,false\n"
    )

    assert main(["intake", *dir_args]) == 0
    quarantined = spark.read.parquet(str(output / "intake" / "repayment_quarantine"))
    assert collect_sorted_rows(quarantined.select("id", "outcome")) == [
        ("stray", "unknown_loan")
    ]

    assert main(["build", *dir_args, "--select", "fact_funding", "--no-checks"]) == 0
    assert main(["remap", *dir_args, str(edits_path)]) == 0
    fundings = spark.read.parquet(str(output / "warehouse" / "fact_funding"))
    assert collect_sorted_rows(
        fundings.select("loan_status_name", "current_exposure_amount")
    ) == [("written_off", 0)]
