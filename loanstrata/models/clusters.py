"""Behavioural segmentation of borrowers using k-means on activity, balance and arrears."""

from __future__ import annotations

from dataclasses import asdict, dataclass, replace
from datetime import date

from pyspark.ml.clustering import KMeans
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    array_min,
    avg,
    expr,
    log1p,
    stddev_pop,
    struct,
)

from loanstrata.functions.lending import DEFAULT_CUTOFF
from loanstrata.functions.numbers import or_zero
from loanstrata.operators.frames import create_literal_df
from loanstrata.plans.loan_book import open_book
from loanstrata.portfolio.positions import customer_positions
from loanstrata.sources.workspace import job_folder, materialize

# Clusters are numbered by sorting their centroids on these features, so the last is the most delinquent.
MEASURES = ("max_days_past_due", "open_amount", "loan_count", "application_count")

_SCHEMA = "offsets ARRAY<DOUBLE>, scales ARRAY<DOUBLE>, means ARRAY<ARRAY<DOUBLE>>, sizes ARRAY<BIGINT>"


@dataclass(frozen=True)
class Segmentation:
    """Standardisation parameters for the log-transformed ``MEASURES``, plus each cluster's centroid and size."""

    offsets: list[float]
    scales: list[float]
    means: list[list[float]]
    sizes: list[int]

    def with_point(self, customers: DataFrame) -> DataFrame:
        """Add each customer's standardised feature vector as ``point``."""
        scaling = zip(MEASURES, self.offsets, self.scales)
        features = [
            expr(f"(log1p({name}) - {offset!r}D) * {scale!r}D")
            for name, offset, scale in scaling
        ]
        return customers.withColumn("point", array(*map(or_zero, features)))

    def nearest(self) -> Column:
        """Return a struct of the squared ``distance`` from ``point`` to the nearest centroid and its ``cluster_no``."""
        candidates = []
        for cluster_no, centroid in enumerate(self.means):
            distance = " + ".join(
                f"pow(point[{axis}] - {value!r}D, 2)"
                for axis, value in enumerate(centroid)
            )
            candidates.append(
                expr(
                    f"named_struct('distance', {distance}, 'cluster_no', {cluster_no})"
                )
            )
        return array_min(array(*candidates))

    def assign(self, customers: DataFrame) -> DataFrame:
        """Assign each new or existing customer to a cluster based on their ``MEASURES``."""
        return self.with_point(customers).select(
            "customer_id", self.nearest()["cluster_no"].alias("cluster_no")
        )

    def save(self, spark: SparkSession, model_dir: str) -> None:
        create_literal_df(spark, [asdict(self)], _SCHEMA).write.json(
            f"{model_dir}/segmentation", mode="overwrite"
        )

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> Segmentation:
        return cls(
            *spark.read.schema(_SCHEMA).json(f"{model_dir}/segmentation").first()
        )


def _fit_kmeans(points: DataFrame, k: int, seed: int) -> list[list[float]]:
    # Spark fails unless initialisation finds k distinct points, and with many duplicates a step may add only one.
    model = KMeans(
        k=k, initSteps=k, featuresCol="point", seed=seed, maxIter=40, tol=0.01
    ).fit(points)
    return [center.tolist() for center in model.clusterCenters()]


def fit_segmentation(customers: DataFrame, clusters: int, seed: int) -> Segmentation:
    """Fit k-means, reseeding empty clusters while distinct points remain. Scans ``customers`` several times."""
    log_features = [log1p(name) for name in MEASURES]
    count, distinct_count, offsets, stddevs = customers.agg(
        F.count("*"),
        approx_count_distinct(array(*log_features)),
        array(*map(avg, log_features)),
        array(*map(stddev_pop, log_features)),
    ).first()
    origin = [0.0] * len(MEASURES)
    if not count:
        return Segmentation(origin, origin, [origin], [0])
    model = Segmentation(
        offsets,
        [1 / value if value > 1e-12 else 0.0 for value in stddevs],
        [origin],
        [count],
    )
    points = model.with_point(customers).select("point")
    k = min(clusters, distinct_count)
    centroids = _fit_kmeans(points, k, seed) if k > 1 else [origin]

    # Each iteration drops empty clusters and adds a centroid at the point farthest from its nearest centroid.
    while True:
        model = replace(model, means=sorted(centroids))
        by_cluster = points.select("point", model.nearest().alias("nearest")).groupBy(
            "nearest.cluster_no"
        )
        cluster_stats = sorted(
            by_cluster.agg(
                F.count("*"), F.max(struct("nearest.distance", "point"))
            ).collect()
        )
        centroids = [model.means[cluster_no] for cluster_no, _, _ in cluster_stats]
        max_distance, farthest_point = max(farthest for _, _, farthest in cluster_stats)
        if len(cluster_stats) == clusters or max_distance == 0:
            return replace(
                model, means=centroids, sizes=[size for _, size, _ in cluster_stats]
            )
        centroids.append(farthest_point)


def _load_borrowers(spark: SparkSession, data_dir: str, cutoff: date) -> DataFrame:
    customers = customer_positions(open_book(spark, data_dir), cutoff)
    return customers.filter("loan_count > 0").select("customer_id", *MEASURES)


def customer_clusters(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: date = DEFAULT_CUTOFF,
    clusters: int = 5,
    seed: int = 0,
) -> DataFrame:
    """Cluster borrowers into behavioural segments and save the model for assigning new customers.

    ``clusters`` sets the number of segments, which are numbered from least to most delinquent. ``seed`` controls
    k-means initialisation.
    """
    borrowers = materialize(_load_borrowers(spark, data_dir, cutoff))
    model = fit_segmentation(borrowers, clusters, seed)
    model.save(spark, job_folder(spark, output_dir, "model"))
    return model.assign(borrowers)


def assign_clusters(
    spark: SparkSession, data_dir: str, model_dir: str, cutoff: date = DEFAULT_CUTOFF
) -> DataFrame:
    """Assign each borrower to a behavioural segment using a saved model."""
    return Segmentation.load(spark, model_dir).assign(
        _load_borrowers(spark, data_dir, cutoff)
    )
