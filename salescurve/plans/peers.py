"""Jobs that compare campaigns and help select training campaigns."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from salescurve.operators import curve_reports
from salescurve.operators.catalog import derive_requests
from salescurve.operators.comparables import find_nearest_peers
from salescurve.operators.final_sales import predict_final_sales
from salescurve.operators.lookalikes import find_nearest_neighbours
from salescurve.operators.shapes import cluster_shapes
from salescurve.plans.curves import national_curves, resampled_curves
from salescurve.plans.models import build_forecaster
from salescurve.rules import DEFAULT_AS_OF, DEFAULT_TRAINING_CUTOFF
from salescurve.sources.inputs import Inputs, Location


def derived_requests(
    spark: SparkSession, source: Location, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Build a forecast request per edition on sale, training on every second earlier edition."""
    return derive_requests(Inputs(spark, source).table("raffle_editions"), as_of).drop(
        "game_id"
    )


def pace_against_peers(spark: SparkSession, source: Location) -> DataFrame:
    """Compare each target's progress with its training campaigns at the same elapsed fraction."""
    forecaster = build_forecaster(Inputs(spark, source))
    return curve_reports.pace(forecaster.accepted(), forecaster.training)


def comparable_campaigns(
    spark: SparkSession, source: Location, as_of: date = DEFAULT_AS_OF, places: int = 3
) -> DataFrame:
    """Find the closed editions of the same product nearest to each open campaign's curve so far."""
    inputs = Inputs(spark, source)
    return find_nearest_peers(
        national_curves(inputs), inputs.table("raffle_editions"), as_of, places
    )


def approx_similar_campaigns(
    spark: SparkSession, source: Location, as_of: date = DEFAULT_AS_OF, places: int = 5
) -> DataFrame:
    """Find each closed campaign's approximate nearest neighbours across all products."""
    vectors = curve_reports.to_vectors(
        resampled_curves(spark, source, as_of), "progress_base"
    )
    return find_nearest_neighbours(vectors, places)


def curve_shape_clusters(
    spark: SparkSession,
    source: Location,
    as_of: date = DEFAULT_AS_OF,
    clusters: int = 4,
) -> DataFrame:
    """Cluster closed campaigns by curve shape, such as front-loaded, steady or back-loaded."""
    vectors = curve_reports.to_vectors(
        resampled_curves(spark, source, as_of), "progress_total"
    )
    return cluster_shapes(vectors, clusters)


def final_sales_model(
    spark: SparkSession,
    source: Location,
    as_of: date = DEFAULT_AS_OF,
    cutoff: date = DEFAULT_TRAINING_CUTOFF,
) -> DataFrame:
    """Predict final sell-through from first-half sales for campaigns closed since `cutoff`."""
    vectors = curve_reports.to_vectors(
        resampled_curves(spark, source, as_of), "progress_total"
    )
    return predict_final_sales(
        vectors, Inputs(spark, source).table("raffle_editions"), cutoff
    )
