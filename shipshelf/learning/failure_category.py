"""Predict a failure's category from its evidence text with a naive Bayes classifier."""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_max,
    avg,
    col,
    concat,
    count,
    get,
    lit,
    regexp_extract_all,
    transform,
    when,
)

from shipshelf.failures.diagnoses import UNKNOWN
from shipshelf.functions.arrays import flatten_arrays, select_fields, sorted_set
from shipshelf.functions.text import ascii_lower
from shipshelf.learning.models import prefix_features

# Match only alphabetic words. Numbers, hashes and identifiers do not generalize to other failures.
_WORD_PATTERN = r"(?U)\b\p{L}{2,}\b"


def examples(reports: DataFrame) -> DataFrame:
    """Build one example per report, deriving ``terms`` only from its evidence, failed phase and failed suite."""

    def extract_terms(item: Column) -> Column:
        words = regexp_extract_all(ascii_lower(item.message), lit(_WORD_PATTERN), 0)
        return when(
            item.relevance == "high", concat(words, prefix_features("key", words))
        ).otherwise(words)

    evidence = select_fields("evidence", "message", "relevance")
    location_terms = concat(
        prefix_features("phase", array("failed_phase")),
        prefix_features("suite", array("failed_suite")),
    )
    return reports.select(
        col("name").alias("report_name"),
        "detected_at",
        "true_category",
        sorted_set(
            concat(flatten_arrays(transform(evidence, extract_terms)), location_terms)
        ).alias("terms"),
    )


def pipeline() -> Pipeline:
    return Pipeline(
        stages=[
            StringIndexer(inputCol="true_category", outputCol="label"),
            HashingTF(
                inputCol="terms", outputCol="features", numFeatures=1 << 14, binary=True
            ),
            NaiveBayes(smoothing=0.1),
        ]
    )


def predict(model: PipelineModel | None, unseen: DataFrame) -> DataFrame:
    """Predict each example's most likely category and its probability, or 'unknown' if there is no model."""
    category, confidence = lit(UNKNOWN), lit(0.0)
    # Hide the label column from the model, as it may contain nulls or labels not seen in training.
    unseen = unseen.withColumnRenamed("true_category", "confirmed")
    if model is not None:
        unseen = model.transform(unseen)
        category = get(lit(model.stages[0].labels), col("prediction").cast("int"))
        confidence = array_max(vector_to_array(col("probability")))
    return unseen.select(
        "report_name",
        col("confirmed").alias("true_category"),
        category.alias("predicted_category"),
        confidence.alias("confidence"),
    )


def evaluate(predictions: DataFrame) -> DataFrame:
    """Return a single row with the accuracy on labelled examples."""
    is_correct = (col("predicted_category") == col("true_category")).cast("int")
    return predictions.agg(
        count(is_correct).alias("examples"), avg(is_correct).alias("accuracy")
    )
