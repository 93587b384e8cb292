"""Entry points that fit a model on a directory of source tables, save it under ``output_dir``, and apply it.

If ``output_dir`` holds a warehouse built with the same parameters, its stored tables are reused.
"""

import logging
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from loanloom.functions import literal
from loanloom.learning import credit_loss, first_payment, segments
from loanloom.operators.lineage import materialize
from loanloom.params import Params
from loanloom.plans.stored import StoredWarehouse
from loanloom.session import run_concurrently

NAMESPACE = "learning"

log = logging.getLogger("loanloom.learning")


def first_payment_default_model(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    params: Params = Params(),
    test_from: datetime = datetime(2026, 1, 1),
) -> DataFrame:
    """Train a first payment default model on loans requested before ``test_from``, and score all labelled loans.

    The out-of-time split mirrors production use. The model and its evaluation metrics per split are saved.
    If the training set is empty, no model is saved and every loan gets a default probability of 0.5.
    """
    warehouse = StoredWarehouse(spark, source_dir, output_dir, params)
    labels = (
        warehouse["loan_first_payment_default"]
        .filter("is_fpd_observable")
        .select("loan_id", "is_fpd")
    )
    labelled = warehouse.apply(first_payment.application_features).join(
        labels, "loan_id"
    )
    split_expr = f"IF(requested_at < {literal(test_from)}, 'train', 'test') AS split"
    examples = materialize(labelled.selectExpr("*", split_expr), "examples")
    training = examples.filter("split = 'train'")
    if training.isEmpty():
        log.warning(
            "no loan with a known first payment was requested before %s", test_from
        )
        return examples.selectExpr(
            "loan_id", "split", "is_fpd", "0.5D AS default_probability"
        )

    model = first_payment.fit_default_model(training)
    predictions = first_payment.with_default_probability(examples, model)

    def save_model() -> None:
        model.write().overwrite().save(
            f"{warehouse.output_dir}/{NAMESPACE}/first_payment_default_model"
        )

    def publish_metrics() -> None:
        metrics = warehouse.publish(
            NAMESPACE,
            "first_payment_default_quality",
            first_payment.evaluate_model(predictions),
        )
        log.info(
            "first payment default model on the test loans: %s",
            metrics.filter("split = 'test'").first(),
        )

    run_concurrently(spark, lambda step: step(), [save_model, publish_metrics])
    return predictions.select("loan_id", "split", "is_fpd", "default_probability")


def credit_score_calibration(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    params: Params = Params(),
) -> DataFrame:
    """Fit and save the calibration curve that maps credit score to first payment default probability."""
    warehouse = StoredWarehouse(spark, source_dir, output_dir, params)
    return warehouse.publish(
        NAMESPACE, "score_calibration", warehouse.apply(first_payment.score_calibration)
    )


def borrower_segments(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    params: Params = Params(),
) -> DataFrame:
    """Cluster borrowers into five segments, save the centroids and feature scaling, and return the assignments."""
    warehouse = StoredWarehouse(spark, source_dir, output_dir, params).keep_shared(
        ["mart_customer_360"]
    )
    features = materialize(warehouse.apply(segments.borrower_features), "features")
    segmentation = segments.fit_segments(features)
    warehouse.publish(NAMESPACE, "borrower_segmentation", segmentation.as_table(spark))
    return segmentation.assign(features)


def expected_credit_loss(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    params: Params = Params(),
) -> DataFrame:
    """Fit and save default timing and loss severity, and return each active loan's lifetime expected loss."""
    warehouse = StoredWarehouse(spark, source_dir, output_dir, params).keep(
        "int_repayment_allocation", "loan_spans"
    )
    history = materialize(warehouse.apply(credit_loss.due_date_history), "history")
    model = credit_loss.fit_loss_model(history, partial(warehouse.publish, NAMESPACE))
    return model.expected_loss(history, params)
