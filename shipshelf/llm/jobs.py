"""Jobs that run the corpus operators on the tables in a source folder."""

import warnings

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    avg,
    coalesce,
    col,
    concat_ws,
    floor,
    lit,
    sha2,
    size,
    transform,
    when,
)

from shipshelf.llm import decontamination, secret_scan, toxicity, warc
from shipshelf.llm.chosen_path import cluster_near_duplicates
from shipshelf.llm.derivatives import derive_records
from shipshelf.llm.importance import resample
from shipshelf.llm.inner_products import top_inner_products
from shipshelf.llm.mixing import Weights, plan_mix
from shipshelf.llm.pseudonyms import pseudonymize
from shipshelf.llm.secret_examples import generate_synthetic_examples
from shipshelf.llm.substrings import remove_duplicate_substrings, words_digest
from shipshelf.llm.tables import bounded_sample, read_corpus_table
from shipshelf.operators.joins import broadcast_if_small
from shipshelf.sources.folders import materialize, resolve_output_folder

# Mix defaults: round-robin source weights, total size as a multiple of the corpus, and maximum epochs per source.
MIX_WEIGHTS = (5, 2, 1)
MIX_TOTAL = 1.5
MIX_EPOCHS = 2

# Spark config that holds the pseudonymization key. Spark redacts configs with "secret" in their name from its logs.
PSEUDONYM_KEY_CONF = "spark.shipshelf.pseudonymSecret"
# Fallback key for when the config is not set. It is public, so its pseudonyms offer no protection.
DEMO_KEY = "for trial runs only"


def archive_derivatives(
    spark: SparkSession, archive_path: str, output: str | None = None
) -> DataFrame:
    """Derive metadata and plain-text archives from the response records in the WARC files at ``archive_path``.

    They are written to ``metadata`` and ``conversion`` under ``output``. Returns their records without the content.
    """
    derived = materialize(derive_records(warc.read_records(spark, archive_path)))
    folder = resolve_output_folder(spark, output)
    for warc_type in ("metadata", "conversion"):
        warc.write_records(
            derived.filter(col("warc_type") == warc_type), (folder / warc_type).path
        )
    return derived.drop("headers", "block")


def nearest_embeddings(
    spark: SparkSession,
    source: str,
    k: int = 20,
    query_stride: int = 20,
    scale: int = 64,
) -> DataFrame:
    """Find the top ``k`` other vectors by inner product for each embedding whose id is divisible by ``query_stride``.

    Each component x is first quantized to the integer floor(scale * x), which makes scores and ties exact.
    """

    def quantize(value: Column) -> Column:
        return when(F.abs(value) < float("inf"), floor(scale * value.cast("double")))

    embeddings = read_corpus_table(spark, source, "embeddings")
    vectors = embeddings.withColumn("embedding", transform("embedding", quantize))
    return top_inner_products(
        vectors.filter(col("vec_id") % query_stride == 0), vectors, k, skip_own=True
    )


def secret_spans(
    spark: SparkSession, source: str, num_examples: int = secret_scan.MOST_EXAMPLES
) -> DataFrame:
    """Return the secrets detected in each document as comma-separated ``kind:start:end`` spans.

    Spans matched by the base patterns are also counted by kind and hashed into a digest. The tagger is trained on
    ``num_examples`` synthetic examples.
    """
    docs = read_corpus_table(spark, source, "documents")
    tagger = secret_scan.fit_tagger(
        generate_synthetic_examples(docs, num_examples), num_examples
    )

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    return secret_scan.find_secrets(docs, tagger, "source").select(
        "doc_id",
        *[
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in secret_scan.PATTERNS
        ],
        sha2(format_spans(filter_spans(*secret_scan.PATTERNS)), 256).alias(
            "base_sha256"
        ),
        format_spans(col("spans")).alias("spans"),
        size(filter_spans(secret_scan.TAGGED)).cast("long").alias("n_tagged"),
    )


def benchmark_contamination(spark: SparkSession, source: str) -> DataFrame:
    """Report for each document whether it contains benchmark items, how many, and the best match."""
    items = decontamination.split_question_answer(
        read_corpus_table(spark, source, "benchmark")
    )
    return decontamination.contamination_report(
        read_corpus_table(spark, source, "documents"), items
    )


def deduplicated_substrings(
    spark: SparkSession, source: str, window: int = 20
) -> DataFrame:
    """Remove from each document any substring of at least ``window`` words that occurs earlier in the corpus.

    ``kept_sha256`` is the digest of the remaining words joined by single spaces.
    """
    deduplicated = remove_duplicate_substrings(
        read_corpus_table(spark, source, "documents"), window
    )
    return deduplicated.select(
        "doc_id",
        "n_words",
        "n_removed",
        words_digest("text").alias("kept_sha256"),
        "text",
    )


def quality_resample(
    spark: SparkSession,
    source: str,
    share: float | None = None,
    max_examples: int = 100_000,
    seed: int = 0,
) -> DataFrame:
    """Rank all documents by importance resampling towards high-quality text, and select the top fraction ``share``.

    The target set is the documents with quality 1 in a sample of at most ``max_examples`` labels. ``share`` defaults
    to their fraction of that sample, or to 1 if there are no labels.
    """
    docs = read_corpus_table(spark, source, "documents")
    labels = (
        read_corpus_table(spark, source, "labels").select("doc_id", "quality").dropna()
    )
    labels = bounded_sample(labels, "doc_id", max_examples)
    if share is None:
        (share,) = labels.agg(
            coalesce(avg((col("quality") == 1).cast("int")), lit(1.0))
        ).first()
    target = docs.join(
        broadcast_if_small(labels.filter(col("quality") == 1).select("doc_id")),
        "doc_id",
        "left_semi",
    )
    return resample(docs, target, round(share * docs.count()), seed=seed)


def near_duplicate_classes(
    spark: SparkSession,
    source: str,
    threshold: float = 0.8,
    shingle_words: int = 5,
    recall: float = 0.999,
) -> DataFrame:
    """Return each document's near-duplicate cluster and the number of documents similar to it."""
    return cluster_near_duplicates(
        read_corpus_table(spark, source, "documents"), threshold, shingle_words, recall
    )


def pseudonymized_documents(spark: SparkSession, source: str) -> DataFrame:
    """Replace the PII in each document with pseudonyms.

    The key is read from the Spark config spark.shipshelf.pseudonymSecret. If unset, warns and uses a public key.
    """
    key = spark.conf.get(PSEUDONYM_KEY_CONF, None)
    if not key:
        warnings.warn(
            f"{PSEUDONYM_KEY_CONF} is not set, so anyone can undo these pseudonyms",
            stacklevel=2,
        )
    docs = read_corpus_table(spark, source, "documents")
    return pseudonymize(docs, key or DEMO_KEY).select("doc_id", "text", "n_pseudonyms")


def source_mix(
    spark: SparkSession,
    source: str,
    weights: Weights = MIX_WEIGHTS,
    total: float = MIX_TOTAL,
    max_epochs: float = MIX_EPOCHS,
    seed: int = 0,
) -> DataFrame:
    """Compute how many words each document contributes to a mix with the given source weights."""
    return plan_mix(
        read_corpus_table(spark, source, "documents"),
        weights,
        total,
        max_epochs,
        seed=seed,
    )


def toxicity_scores(
    spark: SparkSession,
    source: str,
    threshold: float = 0.5,
    max_examples: int = toxicity.MOST_EXAMPLES,
) -> DataFrame:
    """Predict each document's spam, insult and toxicity probabilities, training on at most ``max_examples`` labels."""
    docs, labels = (
        read_corpus_table(spark, source, name) for name in ("documents", "labels")
    )
    chain = toxicity.fit_chain(
        toxicity.build_training_examples(docs, labels, max_examples),
        most_examples=max_examples,
    )
    return toxicity.score_toxicity(docs, chain, threshold)
