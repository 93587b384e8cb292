"""Tests for physical plan properties that affect scalability, and for behaviour on empty sources."""

import io
import re
from contextlib import redirect_stdout
from itertools import pairwise

import pytest

from loanloom import Warehouse
from loanloom.analytics import delinquency, lenders
from loanloom.analytics import queries as analytics
from loanloom.functions import exprs
from loanloom.learning import queries as learning
from loanloom.operators.skew import HOT_KEY_ROWS_SETTING
from loanloom.plans import queries as plans
from loanloom.plans.catalog import MODELS
from loanloom.quality import suite
from tests.sources import (
    make_customer,
    make_installment,
    make_loan,
    make_payment,
    make_timestamped_row,
    write_sources,
)
from tests.support import assert_tables_equal, data_dir


@pytest.fixture
def warehouse(spark, setting):
    """Return a warehouse in which only the code lists are small enough to broadcast."""
    setting("spark.sql.autoBroadcastJoinThreshold", 10_000)
    return Warehouse(spark, data_dir("sf0.1"))


def get_query_plan(df):
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain()
    return buffer.getvalue()


def test_models_avoid_cross_joins_single_partitions_collect_list_and_python_udfs(
    warehouse,
):
    for name in MODELS:
        assert not re.search(
            "Cartesian|NestedLoop|SinglePartition|collect_list|Python",
            get_query_plan(warehouse[name]),
        ), name


@pytest.mark.parametrize(
    ("model", "shuffles"), [("int_loan_milestones", 1), ("int_repayment_allocation", 1)]
)
def test_each_source_is_shuffled_once(warehouse, model, shuffles):
    assert (
        get_query_plan(warehouse[model]).count("Exchange hashpartitioning") == shuffles
    )


@pytest.mark.parametrize("model", ["loan_daily_arrears", "fact_loan_daily_snapshot"])
def test_daily_rows_are_exploded_after_last_shuffle(warehouse, model):
    plan = get_query_plan(warehouse[model])
    assert plan.index("Generate explode(sequence") < plan.index("Exchange")


def test_selecting_fact_columns_scans_only_required_sources(warehouse):
    files = (
        warehouse["fact_loan"]
        .select("loan_id", "partner_id", "lender_count")
        .inputFiles()
    )
    assert {path.rsplit("/", 1)[1] for path in files} == {
        "loan.parquet",
        "partner_loan.parquet",
        "fund.parquet",
    }


def test_scans_use_column_pruning_and_predicate_pushdown(warehouse):
    plan = get_query_plan(
        warehouse["stg_fund"].filter("loan_id = 'L'").select("committed_amount")
    )
    assert (
        "ReadSchema: struct<id:string,loan_id:string,nominal:double>" in plan
        and "EqualTo(loan_id,L)" in plan
    )


@pytest.mark.parametrize(
    "report", [delinquency.collections_worklist, lenders.dominant_lenders]
)
def test_top_n_reports_apply_partial_limit_before_shuffle(warehouse, report):
    assert re.search(
        "WindowGroupLimit .* Partial", get_query_plan(warehouse.apply(report))
    )


def test_delinquency_only_reports_skip_allocation(warehouse):
    assert "due_principal" in get_query_plan(warehouse["loan_spans"])
    assert "due_principal" not in get_query_plan(warehouse.apply(delinquency.episodes))


@pytest.mark.parametrize(
    "query",
    [
        analytics.linked_customer_groups,
        analytics.default_exposure_chains,
        learning.first_payment_default_model,
        learning.credit_score_calibration,
        learning.borrower_segments,
        learning.expected_credit_loss,
    ],
)
def test_iterative_and_ml_queries_handle_empty_sources(spark, tmp_path, query):
    assert query(spark, write_sources(tmp_path)).isEmpty()


def test_checks_shuffle_spans_instead_of_daily_rows(warehouse):
    (uniqueness_check,) = (
        check
        for check in suite.key_checks()
        if check.model == "fact_loan_daily_snapshot"
    )
    plan = get_query_plan(uniqueness_check.violations(warehouse))
    assert "_week" not in plan and plan.index("Generate explode(sequence") < plan.index(
        "Exchange"
    )
    plan = get_query_plan(suite.SNAPSHOT_RECONCILIATION.violations(warehouse))
    assert "_week" not in plan and "sequence(from_date" not in plan


@pytest.mark.parametrize("hot_key_rows", [6, 100_000], ids=["hot keys", "none"])
def test_mart_plan_computes_allocation_at_most_once(
    spark, odd_dir, setting, hot_key_rows
):
    setting(HOT_KEY_ROWS_SETTING, hot_key_rows)
    setting("spark.sql.maxMetadataStringLength", 1000)
    plan = get_query_plan(Warehouse(spark, odd_dir)["mart_delinquency"])
    assert plan.count("/repayment.parquet") == (0 if hot_key_rows == 6 else 1)


@pytest.mark.parametrize("hot_key_rows", [20, 100_000], ids=["hot keys", "none"])
def test_fact_write_reuses_last_lookup_shuffle_for_clustering(
    spark, tmp_path, setting, hot_key_rows
):
    setting(HOT_KEY_ROWS_SETTING, hot_key_rows)
    setting("spark.sql.adaptive.coalescePartitions.enabled", False)
    events = [
        (event_no, min(event_no, 30), f"2026-0{1 + event_no % 6}-10")
        for event_no in [*range(90), 3, 89]
    ]
    sources = write_sources(
        tmp_path,
        customer_master=[
            make_customer(f"C{key_no}", f"2026-0{month}-01", name=str(month))
            for key_no in (1, 30)
            for month in (2, 4)
        ],
        loan=[make_loan(f"L{key_no}", "2026-01-01") for key_no in (1, 30)],
        repayment_schedule=[
            make_installment("L30", installment_no, "2026-03-01", 250)
            for installment_no in (1, 2)
        ],
        repayment=[
            make_payment(f"P{event_no}", f"L{key_no}", day, 20)
            for event_no, key_no, day in events
        ],
        fund=[
            make_timestamped_row(
                day, id=f"F{event_no}", loan_id="L1", lender_account_id=f"C{key_no}"
            )
            for event_no, key_no, day in events
        ],
    )
    warehouse = Warehouse(spark, sources).keep(
        "int_repayment_allocation", "dim_customer", "fact_loan"
    )
    for name, key in (
        ("fact_repayment", "loan_id"),
        ("fact_funding", "lender_customer_id"),
    ):
        df, is_clustered = warehouse.rows_to_write(name)
        assert is_clustered and get_query_plan(df).index("Window") < get_query_plan(
            df
        ).index("Exchange")
        assert_tables_equal(df, warehouse[name])
        by_partition = df.selectExpr(key, "spark_partition_id() AS task").groupBy(
            "task"
        )
        key_ranges = sorted(
            row[1:]
            for row in by_partition.agg(
                *exprs(f"min({key})", f"max({key})", "count(*)")
            ).collect()
        )
        assert all(
            previous[1] <= current[0] for previous, current in pairwise(key_ranges)
        )
        assert (max(size for *_, size in key_ranges) < 60) == (hot_key_rows == 20)
