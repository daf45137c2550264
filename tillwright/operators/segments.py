"""Customer segmentation using k-means on order count, product count and spend."""

from typing import NamedTuple

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MEASURES = ("order_count", "product_count", "spend")


class SegmentModel(NamedTuple):
    """The mean and standard deviation of each of the log-transformed ``MEASURES``, and the standardized centroids."""

    scaling: list[tuple[float, float]]
    centres: list[list[float]]

    def point(self) -> list[str]:
        """Return SQL expressions for a customer's standardized features. A measure with zero variance becomes 0."""
        return [
            (
                f"(({_log_transform_sql(measure)} - {mean!r}D) / {stddev!r}D)"
                if stddev
                else "0D"
            )
            for measure, (mean, stddev) in zip(MEASURES, self.scaling)
        ]

    def nearest(self) -> Column:
        """Return a struct of the squared ``distance`` to a customer's nearest centroid, and its ``segment``."""
        features = self.point()
        distances = (
            " + ".join(f"pow({x} - {c!r}D, 2)" for x, c in zip(features, centroid))
            for centroid in self.centres
        )
        candidates = ", ".join(
            f"struct({distance} AS distance, {n} AS segment)"
            for n, distance in enumerate(distances)
        )
        return F.expr(f"array_min(array({candidates}))")


def _log_transform_sql(measure: str) -> str:
    """Return SQL that log-transforms a measure so outliers don't dominate the segments. Net refunds are clipped to 0."""
    return f"log1p(double(greatest({measure}, 0)))"


def fit_segment_model(customers: DataFrame, num_segments: int = 5) -> SegmentModel:
    """Fit a model on the ``MEASURES`` columns. No segment is empty, given enough distinct feature vectors."""
    stats_exprs = (
        f"struct(avg({x}), IF(min({x}) < max({x}), stddev_pop({x}), 0D))"
        for x in map(_log_transform_sql, MEASURES)
    )
    scaling = [
        (mean or 0.0, stddev)
        for mean, stddev in customers.selectExpr(*stats_exprs).first()
    ]
    model = SegmentModel(scaling, [[0.0] * len(MEASURES)])
    if not any(stddev for _, stddev in scaling):
        return model
    features = F.expr(f"array({', '.join(model.point())})")
    training_set = customers.select(array_to_vector(features).alias("features"))
    k_means_model = KMeans(k=num_segments, maxIter=50, tol=0.02, seed=1).fit(
        training_set
    )
    centroids = [centroid.tolist() for centroid in k_means_model.clusterCenters()]

    # With many duplicate points, k-means can leave clusters empty. Reseed each at the point farthest from its centroid.
    while True:
        model = SegmentModel(scaling, centroids)
        non_empty_segments = (
            customers.select(model.nearest().alias("nearest"), features.alias("point"))
            .groupBy("nearest.segment")
            .agg(F.max(F.struct("nearest.distance", "point")).alias("worst"))
            .collect()
        )
        max_distance, farthest_point = max(row.worst for row in non_empty_segments)
        centroids = [centroids[row.segment] for row in non_empty_segments]
        if len(non_empty_segments) == num_segments or max_distance == 0:
            return SegmentModel(scaling, sorted(centroids, key=sum))
        centroids.append(farthest_point)


def assign_segments(customers: DataFrame, model: SegmentModel) -> DataFrame:
    """Add each customer's ``segment``. Segments are numbered from lowest to highest purchase activity."""
    return customers.withColumn("segment", model.nearest()["segment"])
