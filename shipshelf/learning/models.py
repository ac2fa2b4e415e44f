"""Shared helpers for time-based train/test splits, feature naming and model persistence."""

from datetime import UTC, datetime

from pyspark.ml import Pipeline, PipelineModel
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat_ws, lit, transform

from shipshelf.sources.folders import Folder

TRAINING_CUTOFF = "2026-04-01"


def is_before(timestamp_col: str, cutoff: str) -> Column:
    """Check whether ``timestamp_col`` is before the ISO-8601 ``cutoff``, which is in UTC unless it has an offset."""
    parsed = datetime.fromisoformat(cutoff)
    return col(timestamp_col) < lit(
        parsed if parsed.tzinfo else parsed.replace(tzinfo=UTC)
    )


def prefix_features(prefix: Column | str, values: Column) -> Column:
    """Build ``prefix:value`` feature names so that equal values from different feature groups stay distinct."""
    return transform(values, lambda value: concat_ws(":", lit(prefix), value))


def train_and_save(
    pipeline: Pipeline, examples: DataFrame, folder: Folder
) -> PipelineModel | None:
    """Fit ``pipeline``, save the model and return the reloaded copy. Return None if ``examples`` is empty."""
    if examples.isEmpty():
        return None
    pipeline.fit(examples).write().overwrite().save((folder / "model").path)
    return load(folder)


def load(folder: Folder) -> PipelineModel:
    """Load the model that ``train_and_save`` wrote to ``folder``."""
    return PipelineModel.load((folder / "model").path)
