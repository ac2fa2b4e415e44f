"""The models beat simple guesses on held-out data, and learn nothing from it."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import avg

from shipshelf.learning import failure_category, jobs, models, run_duration, suite_risk
from shipshelf.learning.models import TRAINING_CUTOFF, is_before
from shipshelf.results.runs import extract_runs
from shipshelf.sources.tables import read_table, read_tables
from tests.support.tables import (
    assert_same_rows,
    at,
    get_dataset_path,
    records,
    write_source,
)

JOBS = [
    jobs.learned_failure_category,
    jobs.learned_suite_failure_risk,
    jobs.learned_run_duration,
]


def area_under_roc(failed: np.ndarray, scores: np.ndarray) -> float:
    """By comparing every failure with every success."""
    differences = np.subtract.outer(scores[failed], scores[~failed])
    return float(np.mean((differences > 0) + (differences == 0) / 2))


def recorded(spark, folder, metric: str) -> float:
    return spark.read.parquet((folder / "metrics").path).first()[metric]


@pytest.mark.parametrize(("scale", "least_accuracy"), [("sf0.01", 0), ("sf0.1", 0.8)])
def test_categories_beat_the_commonest_label(spark, folder, scale, least_accuracy):
    predictions = jobs.learned_failure_category(
        spark, get_dataset_path(scale), folder.path
    )
    labelled = predictions.toPandas().dropna()
    accuracy = (labelled.predicted_category == labelled.true_category).mean()
    assert accuracy > max(Counter(labelled.true_category).values()) / len(labelled)
    assert accuracy >= least_accuracy
    assert labelled.confidence.between(0, 1).all()
    assert recorded(spark, folder / "failure_category", "accuracy") == pytest.approx(
        accuracy
    )
    examples = failure_category.examples(
        read_table(spark, get_dataset_path(scale), "failure_reports")
    )
    again = failure_category.predict(models.load(folder / "failure_category"), examples)
    assert_same_rows(again.join(predictions, "report_name", "left_semi"), predictions)


def test_risks_beat_each_suites_failure_rate(spark, folder):
    source = get_dataset_path("sf0.1")
    risks = jobs.learned_suite_failure_risk(spark, source, folder.path).toPandas()
    resources, pushes = read_tables(spark, source, "test_resources", "pr_pushes")
    past = suite_risk.examples(extract_runs(resources), pushes).where(
        is_before("created_at", TRAINING_CUTOFF)
    )
    rates = dict(records(past.groupBy("suite").agg(avg("label"))))
    area = area_under_roc(risks.failed.to_numpy(), risks.risk.to_numpy())
    assert (
        area
        >= area_under_roc(risks.failed.to_numpy(), risks.suite.map(rates).to_numpy())
        + 0.02
    )
    assert recorded(spark, folder / "suite_risk", "area_under_roc") == pytest.approx(
        area
    )


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_durations_beat_the_mean(spark, folder, scale):
    estimates = jobs.learned_run_duration(
        spark, get_dataset_path(scale), folder.path
    ).toPandas()
    resources, updates = read_tables(
        spark, get_dataset_path(scale), "test_resources", "preview_updates"
    )
    past = run_duration.examples(extract_runs(resources), updates).where(
        is_before("created_at", TRAINING_CUTOFF)
    )
    error = (estimates.predicted_seconds - estimates.actual_seconds).abs().mean()
    assert (
        error
        <= 0.75
        * (estimates.actual_seconds - past.agg(avg("actual_seconds")).first()[0])
        .abs()
        .mean()
    )
    assert recorded(
        spark, folder / "run_duration", "mean_absolute_error"
    ) == pytest.approx(error)


@pytest.mark.side_by_side
@pytest.mark.parametrize("job", JOBS)
def test_later_outcomes_have_no_effect_on_predictions(
    spark, rough_rows, rough_source, tmp_path, job
):
    def flipped(result: dict | None) -> dict | None:
        opposites = {"Failed": "Succeeded", "Succeeded": "Failed"}
        return result and result | {
            "status": opposites.get(result["status"], result["status"])
        }

    def altered_run(run: dict) -> dict:
        if run["created_at"] < cut:
            return run
        results = [flipped(result) for result in run["results"] or []]
        return run | {
            "results": results,
            "finished_at": run["finished_at"] and at(days=99),
        }

    cut = at(days=31)
    altered = rough_rows | {
        "test_resources": [altered_run(run) for run in rough_rows["test_resources"]],
        "failure_reports": [
            report
            | {"diagnoses": None}
            | ({} if report["detected_at"] < cut else {"true_category": "novel"})
            for report in rough_rows["failure_reports"]
        ],
    }
    labels = ("true_category", "failed", "actual_seconds")
    expected = job(spark, rough_source).drop(*labels)
    assert 0 < expected.dropna().count() == expected.count()
    assert_same_rows(
        job(spark, write_source(tmp_path / job.__name__, **altered)).drop(*labels),
        expected,
    )


@pytest.mark.side_by_side
@pytest.mark.parametrize("job", JOBS)
@pytest.mark.parametrize("training_examples", [0, 1])
def test_too_little_history_still_gives_predictions(
    spark, tmp_path, job, training_examples
):
    times = [at(days=40), at()][: training_examples + 1]
    run = {
        "kind": "TestRun",
        "preview": "pr-1",
        "results": [{"suite": "smoke", "status": "Succeeded"}],
    }
    source = write_source(
        tmp_path / job.__name__ / str(training_examples),
        test_resources=[
            run | {"name": str(time), "created_at": time, "finished_at": time}
            for time in times
        ],
        failure_reports=[
            {"name": str(time), "detected_at": time, "true_category": "database"}
            for time in times
        ],
    )
    (prediction,) = records(job(spark, source))
    assert 0 <= prediction[-1] <= 1
    if job is jobs.learned_failure_category:
        assert prediction[2] == ("database" if training_examples else "unknown")


@pytest.mark.parametrize("subject", [suite_risk, run_duration])
def test_even_the_rarest_term_reaches_the_model(spark, subject):
    examples = spark.createDataFrame(
        [(["e2e"],), (["e2e", "e2e:a/folder/seen/once/"],)], "terms array<string>"
    )
    features = subject.pipeline().getStages()[0].transform(examples).collect()
    assert [row.features.numNonzeros() for row in features] == [1, 2]
