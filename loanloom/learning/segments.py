"""K-means segmentation of borrowers by borrowing volume and repayment behaviour."""

from dataclasses import dataclass

from pyspark.ml.clustering import KMeans
from pyspark.sql import DataFrame, SparkSession

from loanloom.functions import literal
from loanloom.sources.records import from_records

# Feature names mapped to SQL expressions over the customer mart.
FEATURES = {
    "on_time_rate": "on_time_repayment_rate",
    "log_loans": "log1p(loans_disbursed_count)",
    "log_amount": "log1p(greatest(total_disbursed_amount, 0))",
    "log_max_dpd": "log1p(max_dpd_ever)",
}


def borrower_features(mart_customer_360: DataFrame) -> DataFrame:
    """Build features for every customer who has had an installment fall due."""
    borrowers = mart_customer_360.filter("installments_due_count > 0")
    return borrowers.selectExpr(
        "customer_id",
        *(f"{expression} AS {name}" for name, expression in FEATURES.items()),
    )


@dataclass(frozen=True)
class Segmentation:
    """A fitted segmentation: each feature's mean and standard deviation, and each segment's standardised centroid."""

    scaling: dict[str, tuple[float, float]]
    centres: list[list[float]]

    def standardised(self) -> list[str]:
        """Return a z-score expression for each feature. A constant or null feature evaluates to 0."""
        return [
            (
                f"coalesce(({name} - {literal(mean)}) / {literal(stddev)}, 0)"
                if stddev
                else "0D"
            )
            for name, (mean, stddev) in self.scaling.items()
        ]

    def assign(self, features: DataFrame) -> DataFrame:
        """Assign each customer a ``segment``: the index of the nearest centroid."""
        z_scores = self.standardised()
        distances = (
            " + ".join(
                f"power({z_score} - {literal(coord)}, 2)"
                for z_score, coord in zip(z_scores, centroid)
            )
            for centroid in self.centres
        )
        with_distances = features.selectExpr(
            "customer_id", f"array({', '.join(distances) or '0D'}) AS distances"
        )
        segment_expr = "CAST(array_position(distances, array_min(distances)) - 1 AS INT) AS segment"
        return with_distances.selectExpr("customer_id", segment_expr)

    def as_table(self, spark: SparkSession) -> DataFrame:
        """Return one row per segment and feature, with the scaling parameters and the standardised segment mean."""
        rows = (
            (segment, name, mean, stddev, coord)
            for segment, centroid in enumerate(self.centres)
            for (name, (mean, stddev)), coord in zip(self.scaling.items(), centroid)
        )
        schema = "segment int, feature string, feature_mean double, feature_deviation double, segment_mean double"
        return from_records(spark, rows, schema)


def fit_segments(
    features: DataFrame, n_segments: int = 5, seed: int = 0
) -> Segmentation:
    """Standardise ``borrower_features`` and fit k-means. The input is scanned repeatedly, so materialize it first."""
    # Floating-point error can give a constant feature a tiny stddev, which would scale its noise to unit variance.
    stats_exprs = (
        f"array(avg({name}), IF(min({name}) = max({name}), 0, stddev_pop({name})))"
        for name in FEATURES
    )
    scaler = Segmentation(
        dict(zip(FEATURES, map(tuple, features.selectExpr(*stats_exprs).first()))),
        centres=[],
    )
    points = features.selectExpr(
        f"array({', '.join(scaler.standardised())}) AS features"
    )
    # Spark's k-means fails unless initialisation finds k distinct points; each init step finds at least one.
    distinct_points = points.distinct().take(n_segments + 1)
    if len(distinct_points) <= n_segments:
        return Segmentation(
            scaler.scaling, sorted(row.features for row in distinct_points)
        )
    model = KMeans(
        k=n_segments, initSteps=n_segments, seed=seed, maxIter=200, tol=1e-3
    ).fit(points)
    return Segmentation(
        scaler.scaling, [centroid.tolist() for centroid in model.clusterCenters()]
    )
