"""Predict test run duration with linear regression.

Suites run sequentially, each at a speed that depends on its environment. Run duration is therefore modelled as a
sum with one term per suite and one interaction term per (suite, environment tier) pair.
"""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, concat, count, greatest, lit, when

from shipshelf.functions.arrays import or_empty, sorted_set
from shipshelf.functions.times import seconds_between
from shipshelf.learning.models import prefix_features
from shipshelf.operators.joins import lookup_join
from shipshelf.operators.ranking import first_per_group
from shipshelf.previews.capacity import effective_tier
from shipshelf.previews.updates import UPDATE_ORDER
from shipshelf.results.runs import SKIPPED


def examples(runs: DataFrame, updates: DataFrame) -> DataFrame:
    """Build one example per finished run, deriving ``terms`` from its suites and its cycle's first spec, if any."""
    tiers = updates.select(
        "correlation_id", *UPDATE_ORDER, effective_tier(col("spec")).alias("tier")
    )
    tiers = first_per_group(tiers, ["correlation_id"], UPDATE_ORDER)
    suites = sorted_set(
        F.filter("results", lambda result: ~result.status.eqNullSafe(SKIPPED)).suite
    )
    finished_runs = runs.dropna(subset=["finished_at"]).select(
        "run_name",
        "correlation_id",
        "created_at",
        seconds_between(col("created_at"), col("finished_at")).alias("actual_seconds"),
        suites.alias("suites"),
    )
    tier_terms = or_empty(
        when(col("tier").isNotNull(), prefix_features(col("tier"), col("suites")))
    )
    terms = concat(lit(["setup"]), prefix_features("suite", col("suites")), tier_terms)
    return lookup_join(finished_runs, tiers, ["correlation_id"]).select(
        "run_name", "created_at", "actual_seconds", terms.alias("terms")
    )


def pipeline() -> Pipeline:
    """Build the regression pipeline. With so few features, the normal equation solver fits it in a single pass."""
    return Pipeline(
        stages=[
            HashingTF(
                inputCol="terms", outputCol="features", numFeatures=1 << 10, binary=True
            ),
            LinearRegression(labelCol="actual_seconds", solver="normal", regParam=0.5),
        ]
    )


def predict(model: PipelineModel | None, unseen: DataFrame) -> DataFrame:
    """Predict each example's duration in seconds, clamped to be non-negative, or 0 if there is no model."""
    scored = (
        unseen.withColumn("prediction", lit(0.0))
        if model is None
        else model.transform(unseen)
    )
    return scored.select(
        "run_name",
        "actual_seconds",
        greatest("prediction", lit(0.0)).alias("predicted_seconds"),
    )


def evaluate(predictions: DataFrame) -> DataFrame:
    """Return a single row with the mean absolute error in seconds."""
    error = F.abs(col("predicted_seconds") - col("actual_seconds"))
    return predictions.agg(
        count("*").alias("examples"), avg(error).alias("mean_absolute_error")
    )
