"""Predict each suite's failure probability from changed file paths with sparse logistic regression."""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_distinct,
    array_join,
    coalesce,
    col,
    concat,
    count_if,
    flatten,
    get,
    lit,
    size,
    split,
    transform,
    try_divide,
)

from shipshelf.changes.diffs import changed_paths, path_types
from shipshelf.changes.pull_requests import get_first_push_per_commit
from shipshelf.functions.arrays import or_empty
from shipshelf.learning.models import prefix_features
from shipshelf.operators.joins import lookup_join
from shipshelf.operators.ordered import scan_in_slices, sum_before
from shipshelf.results.runs import get_suite_executions


def examples(runs: DataFrame, pushes: DataFrame) -> DataFrame:
    """Build one example per run and executed suite. ``terms`` crosses the suite with changed folders and file types."""
    numstat = col("numstat")
    path_features = concat(
        flatten(transform(changed_paths(numstat), _parent_folders)), path_types(numstat)
    )
    commits = get_first_push_per_commit(
        pushes.withColumn("traits", array_distinct(path_features)), "traits"
    )
    executions = lookup_join(
        get_suite_executions(runs, "run_name", "commit_sha", "created_at"),
        commits,
        ["commit_sha"],
    )
    terms = array_append(
        prefix_features(col("suite"), or_empty(col("traits"))), col("suite")
    )
    return executions.select(
        "run_name",
        "suite",
        "created_at",
        "failed",
        col("failed").cast("double").alias("label"),
        terms.alias("terms"),
    )


def pipeline() -> Pipeline:
    """Build the classification pipeline.

    Most folders are irrelevant to most suites, so an L1 penalty keeps only the well-supported feature crosses.
    """
    return Pipeline(
        stages=[
            HashingTF(
                inputCol="terms", outputCol="features", numFeatures=1 << 16, binary=True
            ),
            LogisticRegression(
                family="binomial",
                regParam=2e-4,
                elasticNetParam=0.8,
                standardization=False,
                maxIter=30,
            ),
        ]
    )


def predict(model: PipelineModel | None, unseen: DataFrame) -> DataFrame:
    """Predict each example's failure probability, or 0.5 if there is no model."""
    risk = lit(0.5)
    if model is not None:
        unseen = model.transform(unseen)
        risk = get(vector_to_array(col("probability")), 1)
    return unseen.select("run_name", "suite", "failed", risk.alias("risk"))


def evaluate(predictions: DataFrame) -> DataFrame:
    """Return a single row with the exact ROC AUC: the probability that a failure is ranked above a success."""
    failures = col("failures")
    successes = col("successes")
    counts_by_risk = predictions.groupBy("risk").agg(
        count_if("failed").cast("double").alias("failures"),
        count_if(~col("failed")).alias("successes"),
    )
    ranked = scan_in_slices(
        counts_by_risk, [], ["risk"], successes_below=sum_before(successes)
    )
    u_statistic = F.sum(failures * (col("successes_below") + successes / 2))
    return ranked.agg(
        coalesce(F.sum(failures + successes), lit(0)).cast("bigint").alias("examples"),
        try_divide(u_statistic, F.sum(failures) * F.sum(successes)).alias(
            "area_under_roc"
        ),
    )


def _parent_folders(path: Column) -> Column:
    """Return all ancestor folders of ``path``, outermost first, each with a trailing slash."""
    parts = split(path, "/")
    return transform(
        F.slice(parts, 1, size(parts) - 1),
        lambda _, depth: concat(
            array_join(F.slice(parts, 1, depth + 1), "/"), lit("/")
        ),
    )
