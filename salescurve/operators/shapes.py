"""K-means clustering of campaigns by the shape of their sales curves."""

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_min,
    array_position,
    col,
    element_at,
    lit,
    sqrt,
    transform,
    zip_with,
)

from salescurve.session import run_concurrently
from salescurve.sources.scratch import materialize

_SHAPES_PER_TASK = 200_000

# Each k-means iteration lowers the cost, so it always converges and needs no iteration limit.
_NO_LIMIT = 2**31 - 1


def cluster_shapes(
    vectors: DataFrame, num_clusters: int = 4, num_inits: int = 5
) -> DataFrame:
    """Assign each campaign a `cluster_no` and compute its `distance` to that cluster's centroid.

    A shape is a progress `vector` normalized by its last value, which must be positive. The best of
    several seeded k-means runs is kept, and clusters are numbered by their smallest campaign id.
    """
    final_progress = element_at("vector", -1)
    shape = transform("vector", lambda value: value / final_progress).alias("shape")
    shapes = materialize(
        vectors.where(final_progress > 0).select("campaign_id", "campaign", shape)
    )
    centroids = lit(_fit_centroids(shapes, num_clusters, num_inits)).cast(
        "array<array<double>>"
    )
    assignments = (
        shapes.withColumn("distances", transform(centroids, _distance_to_centroid))
        .withColumn("distance", array_min("distances"))
        .withColumn("centre", array_position("distances", col("distance")))
    )
    min_campaign_ids = (
        assignments.groupBy("centre").agg(F.min("campaign_id").alias("first")).collect()
    )
    centroid_order = [
        row.centre for row in sorted(min_campaign_ids, key=lambda row: row.first)
    ]
    cluster_no = array_position(lit(centroid_order).cast("array<long>"), col("centre"))
    return assignments.select(
        "campaign_id", "campaign", cluster_no.alias("cluster_no"), "distance"
    )


def _fit_centroids(
    shapes: DataFrame, num_clusters: int, num_inits: int
) -> list[list[float]]:
    """Return the converged centroids, or the distinct shapes if there are at most `num_clusters`."""
    distinct_shapes = shapes.select("shape").distinct().take(num_clusters + 1)
    if len(distinct_shapes) <= num_clusters:
        return [row.shape for row in distinct_shapes]
    # K-means samples initial centroids per partition, so fix the layout to make it deterministic.
    features = materialize(
        shapes.repartition(shapes.count() // _SHAPES_PER_TASK + 1, "campaign_id")
        .sortWithinPartitions("campaign_id")
        .select(array_to_vector("shape").alias("features"))
    )
    estimators = [
        KMeans(
            k=num_clusters,
            seed=seed,
            initSteps=num_clusters,
            tol=1e-9,
            maxIter=_NO_LIMIT,
        )
        for seed in range(num_inits)
    ]
    models = run_concurrently(
        shapes.sparkSession,
        *(partial(estimator.fit, features) for estimator in estimators),
    )
    best_model = min(models, key=lambda model: round(model.summary.trainingCost, 9))
    return [centroid.tolist() for centroid in best_model.clusterCenters()]


def _distance_to_centroid(centre: Column) -> Column:
    squared_diffs = zip_with(
        "shape", centre, lambda value, mean: (value - mean) * (value - mean)
    )
    return sqrt(aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x))
