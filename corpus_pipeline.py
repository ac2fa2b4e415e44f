"""Five-stage pipeline that turns raw documents into a training data mix.

Each stage takes a SparkSession, the previous stage's output, and the source directory containing the labels and
benchmark tables. Every stage except the last preserves its input columns.

Null and empty texts pass every filter, and texts are never truncated. From the second stage on, rows with a null id
are dropped and the rest are deduplicated by id. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from shipshelf.llm import chosen_path, decontamination, mixing, secret_scan, toxicity
from shipshelf.llm.jobs import MIX_EPOCHS, MIX_TOTAL, MIX_WEIGHTS
from shipshelf.llm.secret_examples import generate_synthetic_examples
from shipshelf.llm.tables import read_corpus_table
from shipshelf.sources.folders import resolve_output_folder


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a classifier chain trained on the labelled documents in ``sf_dir``."""
    labelled_docs, labels = (
        read_corpus_table(spark, sf_dir, name) for name in ("documents", "labels")
    )
    return toxicity.drop_toxic(
        docs,
        toxicity.fit_chain(toxicity.build_training_examples(labelled_docs, labels)),
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop exact and near duplicates, keeping the document with the lowest id in each group."""
    return chosen_path.drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain text from a benchmark item."""
    benchmark_items = decontamination.split_question_answer(
        read_corpus_table(spark, sf_dir, "benchmark")
    )
    return decontamination.drop_contaminated(docs, benchmark_items)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask secrets and recompute ``n_chars``. No documents are dropped."""
    masked_docs = secret_scan.mask_secrets(
        docs, secret_scan.fit_tagger(generate_synthetic_examples(docs)), "source"
    )
    return masked_docs.withColumn("n_chars", length("text").cast("long"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its target weight. ``epoch`` numbers the copies of a document."""
    return mixing.build_mix(docs, MIX_WEIGHTS, total=MIX_TOTAL, most_epochs=MIX_EPOCHS)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("secrets", mask_secrets),
    ("mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return the training mix.

    Each stage's result is written as Parquet under ``output`` (by default, a new subfolder of the shared folder) and
    read back by the next stage. Reusing the ``output`` of an interrupted run resumes after the last completed stage.
    """
    output_folder = resolve_output_folder(spark, output)
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage_folder = output_folder / name
        if not stage_folder.find("*/_SUCCESS"):
            stage(spark, docs, sf_dir).write.parquet(
                (stage_folder / str(len(stage_folder.find("*")) + 1)).path
            )
        attempt, _ = stage_folder.find("*/_SUCCESS")[0]
        docs = spark.read.parquet((stage_folder / attempt).path)
    return docs
