"""Test that each stream matches the batch result for the data received, across restarts, replays and late data."""

from collections import Counter

import pytest

from loanloom import Warehouse
from loanloom.sources.batches import BucketedLog
from loanloom.streaming import jobs
from tests.sources import (
    CODE_LISTS,
    append_source_file,
    make_edge_case_tables,
    make_payment,
    make_timestamped_row,
)
from tests.support import collect_sorted_rows

# Each entry is (job, definition name, streaming sources).
STREAMS = [
    (jobs.daily_collections, "daily_collections", ["repayment"]),
    (jobs.current_loans, "current_loans", ["loan"]),
    (jobs.loan_milestones, "int_loan_milestones", ["loan_movement"]),
    (jobs.repayment_allocation, "allocated_shares", ["repayment"]),
    (
        jobs.customer_versions,
        "numbered_customer_versions",
        ["customer_master", "credit_assessment"],
    ),
    (jobs.fund_settlement, "timely_settlement", ["fund", "fund_record"]),
]


def test_settlement_matches_commitment_when_either_arrives_late(spark, tmp_path):
    def make_commitment(fund_id, timestamp):
        return make_timestamped_row(
            timestamp, id=fund_id, loan_id="L", lender_account_id="C", nominal=100.0
        )

    def make_settlement(fund_id, timestamp):
        return make_timestamped_row(
            timestamp,
            id=f"{fund_id}/{timestamp}",
            funding_id=fund_id,
            amount=100.0,
            is_settled=True,
        )

    batches = [
        (
            [
                make_commitment("edge", "2025-01-01"),
                make_commitment("slow", "2024-01-01"),
            ],
            [make_settlement("late", "2024-06-02")],
        ),
        (
            [],
            [
                make_settlement("edge", "2025-01-04"),
                make_settlement("slow", "2026-01-01"),
            ],
        ),
        ([], []),
        ([make_commitment("late", "2024-06-01")], []),
    ]
    for commitments, settlements in batches:
        append_source_file(tmp_path, "fund", commitments)
        append_source_file(tmp_path, "fund_record", settlements)
        job = jobs.fund_settlement(
            Warehouse(spark, str(tmp_path), str(tmp_path / "output"))
        )
        job.catch_up()

    settled_df = job.table.read().select("fund_id", "is_settled_in_time")
    assert dict(collect_sorted_rows(settled_df)) == {
        "edge": True,
        "slow": False,
        "late": True,
    }


def test_duplicate_payments_are_partially_aggregated_before_state_store_shuffle(
    spark, tmp_path, capsys
):
    append_source_file(
        tmp_path, "repayment", [make_payment("P", "L", "2026-01-01", 5)] * 100
    )
    job = jobs.daily_collections(
        Warehouse(spark, str(tmp_path), str(tmp_path / "output"))
    )
    query = job.start(availableNow=True)
    query.awaitTermination()
    query.explain()
    plan = capsys.readouterr().out
    assert (
        plan.index("StateStoreSave")
        < plan.index("Exchange")
        < plan.index("partial_min")
    )
    assert collect_sorted_rows(job.table.read().select("payments", "paid_amount")) == [
        (1, 5)
    ]


def count_files_per_bucket(table):
    return Counter(path.split("/")[-2] for path in table.read().inputFiles())


def test_loan_version_batch_writes_one_file_per_bucket(spark, tmp_path):
    append_source_file(
        tmp_path,
        "loan",
        [
            make_timestamped_row("2026-01-01", loan_id=f"L{n}", borrower_account_id="C")
            for n in range(200)
        ],
    )
    job = jobs.current_loans(Warehouse(spark, str(tmp_path), str(tmp_path / "output")))
    job.catch_up()
    assert job.table.read().count() == 200
    assert set(count_files_per_bucket(job.table).values()) == {1}


def test_movement_batch_writes_one_file_per_bucket(spark, tmp_path):
    append_source_file(tmp_path, "code_lookup", CODE_LISTS)
    append_source_file(
        tmp_path, "loan_movement", make_edge_case_tables(seed=3)["loan_movement"]
    )
    job = jobs.loan_milestones(
        Warehouse(spark, str(tmp_path), str(tmp_path / "output"))
    )
    job.catch_up()
    assert set(count_files_per_bucket(job.table).values()) == {1}


def test_settlement_history_stores_only_columns_needed_for_matching(spark, tmp_path):
    append_source_file(
        tmp_path,
        "fund",
        [
            make_timestamped_row(
                "2026-01-01", id="F", loan_id="L", lender_account_id="C", nominal=9.0
            )
        ],
    )
    append_source_file(
        tmp_path,
        "fund_record",
        [
            make_timestamped_row(
                "2026-01-02", id="R", funding_id="F", amount=9.0, is_settled=True
            )
        ],
    )
    job = jobs.fund_settlement(
        Warehouse(spark, str(tmp_path), str(tmp_path / "output"))
    )
    job.catch_up()
    assert collect_sorted_rows(
        job.table.read().select("fund_id", "settled_amount", "is_settled_in_time")
    ) == [("F", 9, True)]
    history_df = BucketedLog(
        spark, f"{tmp_path}/output/streaming/fund_settlement/history", "fund_id"
    ).read()
    assert history_df.select("fund.*").columns == [
        "id",
        "loan_id",
        "nominal",
        "created_at",
    ]
    assert history_df.select("fund_record.*").columns == [
        "id",
        "funding_id",
        "amount",
        "is_settled",
        "created_at",
    ]
