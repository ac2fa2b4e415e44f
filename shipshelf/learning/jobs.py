"""Training jobs. Each reads its tables from the ``source`` folder and trains on data before ``train_before``.

Each job writes its ``model``, held-out ``predictions`` and evaluation ``metrics`` to its own subfolder of
``output``, and returns the predictions.
"""

from collections.abc import Callable

from pyspark.ml import Pipeline, PipelineModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from shipshelf.learning import failure_category, run_duration, suite_risk
from shipshelf.learning.models import TRAINING_CUTOFF, is_before, train_and_save
from shipshelf.results.runs import extract_runs
from shipshelf.sources.folders import Folder, materialize, resolve_output_folder
from shipshelf.sources.stored import write_table
from shipshelf.sources.tables import read_table, read_tables


def _train_and_evaluate(
    examples: DataFrame,
    is_training: Column,
    pipeline: Pipeline,
    predict: Callable[[PipelineModel | None, DataFrame], DataFrame],
    evaluate: Callable[[DataFrame], DataFrame],
    folder: Folder,
) -> DataFrame:
    examples = materialize(examples)
    model = train_and_save(pipeline, examples.filter(is_training), folder)
    predictions = write_table(
        predict(model, examples.filter(~is_training)), folder / "predictions"
    )
    write_table(evaluate(predictions), folder / "metrics")
    return predictions


def learned_failure_category(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    train_before: str = TRAINING_CUTOFF,
) -> DataFrame:
    """Train on failures with a confirmed cause, then predict the category of later or unlabelled reports."""
    return _train_and_evaluate(
        failure_category.examples(read_table(spark, source, "failure_reports")),
        col("true_category").isNotNull() & is_before("detected_at", train_before),
        failure_category.pipeline(),
        failure_category.predict,
        failure_category.evaluate,
        resolve_output_folder(spark, output) / "failure_category",
    )


def learned_suite_failure_risk(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    train_before: str = TRAINING_CUTOFF,
) -> DataFrame:
    """Train on changed paths and suite outcomes, then predict each suite's failure risk in later runs."""
    resources, pushes = read_tables(spark, source, "test_resources", "pr_pushes")
    return _train_and_evaluate(
        suite_risk.examples(extract_runs(resources), pushes),
        is_before("created_at", train_before),
        suite_risk.pipeline(),
        suite_risk.predict,
        suite_risk.evaluate,
        resolve_output_folder(spark, output) / "suite_risk",
    )


def learned_run_duration(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    train_before: str = TRAINING_CUTOFF,
) -> DataFrame:
    """Fit suite durations by environment tier, then predict the total duration of later runs."""
    resources, updates = read_tables(spark, source, "test_resources", "preview_updates")
    return _train_and_evaluate(
        run_duration.examples(extract_runs(resources), updates),
        is_before("created_at", train_before),
        run_duration.pipeline(),
        run_duration.predict,
        run_duration.evaluate,
        resolve_output_folder(spark, output) / "run_duration",
    )
