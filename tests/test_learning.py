"""Tests for the ML models, evaluated on held-out loans and against simple baselines."""

from datetime import date

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import Observation
from pyspark.sql.functions import count

from loanloom import Params, Warehouse
from loanloom.definitions import build_standalone_sql
from loanloom.learning import first_payment, queries
from tests.sources import (
    parse_timestamp,
    make_installment,
    make_loan,
    make_movement,
    make_edge_case_tables,
    make_payment,
    write_sources,
)
from tests.support import assert_tables_equal, data_dir, collect_sorted_rows, run_sql


def select(source_dir, sql, params=Params()):
    return run_sql(
        source_dir, build_standalone_sql("selection", params, selection=sql)
    ).to_pandas()


def area_under_curve(scores, labels):
    n_positive = labels.sum()
    n_negative = (~labels).sum()
    return (scores.rank()[labels].sum() - n_positive * (n_positive + 1) / 2) / (
        n_positive * n_negative
    )


def test_fpd_model_is_calibrated_and_beats_grade_baseline_on_test_split(
    spark, tmp_path
):
    source_dir = data_dir("sf0.1")
    scored_df = queries.first_payment_default_model(spark, source_dir, str(tmp_path))
    loans = (
        scored_df.toArrow()
        .to_pandas()
        .merge(select(source_dir, "SELECT loan_id, grade FROM stg_loan"))
    )
    train = loans[loans.split == "train"]
    test = loans[loans.split == "test"]

    assert loans.default_probability.between(0, 1).all()
    assert train.default_probability.mean() == pytest.approx(
        train.is_fpd.mean(), abs=0.005
    )
    auc = area_under_curve(test.default_probability, test.is_fpd)
    assert auc > area_under_curve(test.grade.fillna("~"), test.is_fpd)

    metrics_df = spark.read.parquet(
        str(tmp_path / "learning" / "first_payment_default_quality")
    )
    assert metrics_df.where("split = 'test'").first().auc == pytest.approx(
        auc, abs=1e-3
    )
    model = PipelineModel.load(
        str(tmp_path / "learning" / "first_payment_default_model")
    )
    features_df = Warehouse(spark, source_dir).apply(first_payment.application_features)
    rescored_df = first_payment.with_default_probability(features_df, model).join(
        scored_df, "loan_id", "left_semi"
    )
    assert_tables_equal(
        *(
            df.select("loan_id", "default_probability")
            for df in (rescored_df, scored_df)
        )
    )


def test_held_out_labels_do_not_leak_into_predictions(spark, tmp_path):
    tables = make_edge_case_tables(seed=4)
    test_from = parse_timestamp("2026-04-01")
    sources = write_sources(tmp_path / "paid", **tables)
    scored_df = queries.first_payment_default_model(spark, sources, test_from=test_from)
    labels_sql = (
        "SELECT loan_id, is_fpd FROM loan_first_payment_default WHERE is_fpd_observable"
    )
    assert_tables_equal(
        scored_df.select("loan_id", "is_fpd"),
        run_sql(sources, build_standalone_sql("labelled", labelled=labels_sql)),
    )

    test_loan_ids = {row.loan_id for row in scored_df.where("split = 'test'").collect()}
    tables["repayment"] = [
        row for row in tables["repayment"] if row["loan_id"] not in test_loan_ids
    ]
    unpaid_sources = write_sources(tmp_path / "unpaid", **tables)
    unpaid_df = queries.first_payment_default_model(
        spark, unpaid_sources, test_from=test_from
    )
    before, after = (
        dict(collect_sorted_rows(df.select("loan_id", "default_probability")))
        for df in (scored_df, unpaid_df)
    )
    assert test_loan_ids & after.keys() and after == pytest.approx(
        {loan_id: before[loan_id] for loan_id in after}
    )


def test_fpd_model_handles_single_class_training_set(spark, tmp_path):
    loans = [
        make_loan("old", "2025-01-01"),
        make_loan("new", "2026-02-01", grade="never seen"),
    ]
    schedule = [
        make_installment("old", 1, "2025-02-01", 1000),
        make_installment("new", 1, "2026-03-01", 1000),
    ]
    sources = write_sources(tmp_path, loan=loans, repayment_schedule=schedule)
    scored_df = queries.first_payment_default_model(spark, sources)
    assert collect_sorted_rows(scored_df) == [
        ("new", "test", True, 1.0),
        ("old", "train", True, 1.0),
    ]


def test_expected_credit_loss_matches_manual_calculation(spark, tmp_path):
    """The history has one repaid loan and one default on the second of two installments, with a 20% recovery."""
    start_dates = {
        "repaid": "2025-01-01",
        "lost": "2025-01-01",
        "live": "2026-08-01",
        "late": "2026-06-01",
    }
    due_dates = {
        "repaid": ("2025-02-01", "2025-03-01"),
        "lost": ("2025-02-01", "2025-03-01"),
        "live": ("2026-09-01", "2026-10-01"),
        "late": ("2026-07-01", "2026-08-01"),
    }
    sources = write_sources(
        tmp_path,
        loan=[make_loan(loan_id, start) for loan_id, start in start_dates.items()],
        loan_movement=[
            *(
                make_movement(loan_id, "disbursed", start)
                for loan_id, start in start_dates.items()
            ),
            make_movement("repaid", "repaid", "2025-03-01"),
            make_movement("lost", "written_off", "2025-08-01"),
        ],
        repayment_schedule=[
            make_installment(loan_id, n, day, 500)
            for loan_id in due_dates
            for n, day in enumerate(due_dates[loan_id], 1)
        ],
        repayment=[
            make_payment("P1", "repaid", "2025-02-01", 1000),
            make_payment("P2", "lost", "2025-02-01", 500),
            make_payment("P3", "lost", "2025-10-01", 100),
            make_payment("not yet known", "lost", "2026-08-23", 400),
        ],
    )
    mean_hazard = (1 + 0.5) / (2 + 1)
    first_hazard = (0 + 20 * mean_hazard) / (1 + 20)
    last_hazard = (1 + 20 * mean_hazard) / (1 + 20)
    relative_risk = (1 + 5) / (first_hazard + last_hazard + 5)
    marginal_pds = (
        first_hazard * relative_risk / 2,
        (1 - first_hazard * relative_risk / 2) * last_hazard * relative_risk / 2,
    )

    losses_df = queries.expected_credit_loss(spark, sources)
    assert collect_sorted_rows(
        losses_df.select("loan_id", "stage", "default_probability", "expected_loss")
    ) == [
        ("late", 2, 1, pytest.approx(1000 * 0.8)),
        (
            "live",
            1,
            pytest.approx(sum(marginal_pds)),
            pytest.approx((marginal_pds[0] * 1000 + marginal_pds[1] * 500) * 0.8),
        ),
    ]


def test_scoring_works_in_session_with_observed_metrics(spark, odd_dir):
    spark.range(1).observe(Observation(), count("*")).collect()
    scored_df = queries.first_payment_default_model(
        spark, odd_dir, test_from=parse_timestamp("2026-04-01")
    )
    probabilities = {row.default_probability for row in scored_df.collect()}
    assert len(probabilities) > 1 and all(
        0 <= probability <= 1 for probability in probabilities
    )
