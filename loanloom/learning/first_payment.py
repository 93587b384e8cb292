"""First payment default (FPD) models, based on application features or on the credit score alone."""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame

from loanloom.analytics.credit import join_scores_with_outcomes, compute_auc_ks
from loanloom.functions import HIGHEST_SCORE, LOWEST_SCORE, exprs, ratio
from loanloom.models.loans import get_request_events
from loanloom.operators.asof import History, as_of_join
from loanloom.operators.lineage import materialize
from loanloom.session import new_scratch_path
from loanloom.sources.skew import SourceSkew

# Placeholder values outside the valid score range count as unscored.
HAS_SCORE = f"credit_score BETWEEN {LOWEST_SCORE} AND {HIGHEST_SCORE}"

_CATEGORICAL_FEATURES = (
    "grade",
    "loan_type_id",
    "repayment_mode",
    "partner_id",
    "entity_type",
)
_NUMERIC_FEATURES = {
    "score_level": f"IF({HAS_SCORE}, (credit_score - 600) / 100, 0)",
    "is_unscored": f"IF({HAS_SCORE}, 0, 1)",
    "log_amount": "log1p(greatest(coalesce(nominal_loan, nominal_request), 0))",
    "log_tenor": "log1p(greatest(tenor_months, 0))",
    "share_refused": f"1 - greatest(least({ratio('nominal_loan', 'nominal_request')}, 1), 0)",
}

# Probabilities are rounded to this many decimals before computing AUC and KS.
_RANKING_DECIMALS = 4


def get_point_in_time_applications(
    loan_applications: DataFrame, customer_history: DataFrame, skew: SourceSkew
) -> DataFrame:
    """Return each loan with its borrower's entity type and credit score as of the request time.

    Unlike the fact tables, this doesn't fall back to a customer's first version, which would leak future data.
    """
    return as_of_join(
        get_request_events(loan_applications),
        History(customer_history, "customer_id", since="event_ts"),
        take={"entity_type": "entity_type", "credit_score": "credit_score"},
        hot=skew.hot_customers(loan="borrower_account_id"),
    )


def application_features(
    loan_applications: DataFrame, customer_history: DataFrame, skew: SourceSkew
) -> DataFrame:
    """Build the features known at loan approval, with nulls imputed. Loan status and payments are excluded."""
    return get_point_in_time_applications(
        loan_applications, customer_history, skew
    ).selectExpr(
        "loan_id",
        "requested_at",
        *(
            f"coalesce({column}, '<missing>') AS {column}"
            for column in _CATEGORICAL_FEATURES
        ),
        *(
            f"CAST({expression} AS DOUBLE) AS {name}"
            for name, expression in _NUMERIC_FEATURES.items()
        ),
    )


def fit_default_model(training: DataFrame) -> PipelineModel:
    """Fit a regularised logistic regression on ``application_features`` with the label ``is_fpd``.

    Feature hashing avoids building a vocabulary and handles unseen categories.
    """
    hasher = FeatureHasher(
        inputCols=[*_CATEGORICAL_FEATURES, *_NUMERIC_FEATURES],
        outputCol="features",
        numFeatures=2**12,
    )
    regression = LogisticRegression(regParam=0.01, maxIter=50, tol=1e-5)
    model = Pipeline(stages=[hasher, regression]).fit(
        training.selectExpr("*", "CAST(is_fpd AS INT) AS label")
    )
    # Save and reload the model to drop its training summary. The summary references the SparkSession, which can't
    # be serialized for tasks once it has observed any metrics.
    model_path = new_scratch_path(training.sparkSession, "model")
    model.save(model_path)
    return PipelineModel.load(model_path)


def with_default_probability(features: DataFrame, model: PipelineModel) -> DataFrame:
    """Add the model's ``default_probability`` to ``application_features``."""
    probability = vector_to_array("probability")[1].alias("default_probability")
    return model.transform(features).select(*exprs(*features.columns), probability)


def evaluate_model(predictions: DataFrame) -> DataFrame:
    """Compute ranking (AUC, KS) and calibration metrics for ``default_probability`` per ``split``."""
    ranking_metrics = compute_auc_ks(
        predictions,
        ["split"],
        f"-round(default_probability, {_RANKING_DECIMALS})",
        "is_fpd",
    )
    calibration_metrics = predictions.groupBy("split").agg(
        *exprs(
            "avg(CAST(is_fpd AS INT)) AS default_share",
            "avg(default_probability) AS mean_probability",
            "avg(power(default_probability - CAST(is_fpd AS INT), 2)) AS brier_score",
        )
    )
    return ranking_metrics.join(calibration_metrics, "split")


def score_calibration(
    loan_borrower_at_request: DataFrame, loan_first_payment_default: DataFrame
) -> DataFrame:
    """Estimate the default probability of each credit score with a non-increasing isotonic regression.

    The fit needs only each score's default rate and weight, so loans are aggregated by score first.
    """
    by_score = join_scores_with_outcomes(
        loan_borrower_at_request, loan_first_payment_default
    ).groupBy(*exprs("credit_score_at_request AS credit_score"))
    counts = materialize(
        by_score.agg(*exprs("count(*) AS loans", "count_if(is_fpd) AS defaults")),
        "scores",
    )
    training = counts.selectExpr(
        "*", "CAST(credit_score AS DOUBLE) AS features", "defaults / loans AS label"
    )
    model = IsotonicRegression(
        isotonic=False, weightCol="loans", predictionCol="default_probability"
    ).fit(training)
    return model.transform(training).drop("features", "label")
