"""Predict a campaign's final share sold from its first half, using one model for all products."""

from datetime import date

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, count, element_at, lit, when

from salescurve.functions.measures import coalesce_zero
from salescurve.operators.catalog import products_by_name
from salescurve.operators.curve_reports import PCT_STEP
from salescurve.operators.large_groups import prepare_for_skew_join
from salescurve.sources.scratch import materialize

_STAGES = {"quarter_progress": 25, "half_progress": 50, "actual_final": 100}
_PRODUCT_MEANS = ("half_progress", "actual_final")


def predict_final_sales(
    vectors: DataFrame, editions: DataFrame, cutoff: date, reg_param: float = 1e-4
) -> DataFrame:
    """Train on campaigns closed before `cutoff` and predict `est_final` for the rest.

    The model is a ridge regression. Its features are the campaign's progress at 25% and 50% of its
    period, and the mean progress of its product's training campaigns at 50% and 100%. Sales
    patterns are stable per product, so those means distinguish a fast start from a strong campaign.
    """
    product = F.min("product_id").alias("product")
    products = products_by_name(editions).groupBy("campaign").agg(product)
    campaigns = materialize(
        vectors.join(products, "campaign", "left").select(
            "campaign_id",
            "campaign",
            "product",
            (col("close_date") < cutoff).alias("trains"),
            *(
                element_at("vector", pct // PCT_STEP).alias(name)
                for name, pct in _STAGES.items()
            ),
        )
    )
    training = campaigns.where("trains")
    global_means = training.agg(
        *(avg(name).alias(name) for name in _PRODUCT_MEANS)
    ).first()
    if global_means["actual_final"] is None:
        predictions = campaigns.withColumn("est_final", lit(None).cast("double"))
    else:
        product_sums = training.groupBy("product").agg(
            count("*").alias("editions"),
            *(F.sum(name).alias(f"{name}_sum") for name in _PRODUCT_MEANS),
        )
        product_means = [
            _smoothed_product_mean(name, global_means[name]) for name in _PRODUCT_MEANS
        ]
        examples = campaigns.join(
            prepare_for_skew_join(product_sums), "product", "left"
        ).withColumn(
            "features",
            array_to_vector(array("quarter_progress", "half_progress", *product_means)),
        )
        ridge = LinearRegression(
            labelCol="actual_final", predictionCol="est_final", regParam=reg_param
        )
        predictions = ridge.fit(examples.where("trains")).transform(examples)
    return predictions.where(~col("trains")).select(
        "campaign_id", "campaign", "half_progress", "actual_final", "est_final"
    )


def _smoothed_product_mean(col_name: str, global_mean: float) -> Column:
    """Return the product's leave-one-out training mean, with `global_mean` as one extra sample.

    Each training campaign is excluded from its own mean to prevent target leakage.
    """
    self_count = (col("trains") & col("editions").isNotNull()).cast("int")
    leave_one_out_sum = coalesce_zero(f"{col_name}_sum") - when(
        self_count == 1, col(col_name)
    ).otherwise(0)
    return (leave_one_out_sum + global_mean) / (
        coalesce_zero("editions") - self_count + 1
    )
