"""Data selection with importance resampling (DSIR; Xie et al., 2023).

The target text and the raw corpus are each modeled as a bag of hashed unigrams and bigrams. A document's importance
weight is the ratio of its probabilities under the two models. Adding Gumbel noise to the log weights and taking the
top k samples k documents without replacement, in proportion to their weights.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, log

from shipshelf.llm.arrays import GOLDEN_GAMMA, mix64
from shipshelf.llm.tables import scratch_tables, uniform, configure_arrow_batch_size
from shipshelf.llm.words import Words, slice_batches, make_text_udf
from shipshelf.operators.ordered import with_global_row_number

NUM_BUCKETS = 1 << 17
# Average pseudocount per bucket for smoothing the target model toward the raw model. Limits a small target's influence.
SMOOTHING = 1.0


def resample(
    docs: DataFrame,
    target: DataFrame,
    size: int,
    buckets: int = NUM_BUCKETS,
    seed: int = 0,
) -> DataFrame:
    """Sample ``size`` documents from ``docs`` to match the text distribution of ``target``.

    Returns ``doc_id``, ``log_weight``, the 1-based ``rank`` and a ``selected`` flag for every input row. Both models
    are fitted on their full input. The log weight is 0 for null or empty texts, and for all rows if the target is
    empty. The noise depends only on ``seed``, ID and text, so rows with null or duplicate IDs are sampled normally and
    identical rows get adjacent ranks. Other columns are ignored; empty input returns no rows.
    """
    spark = docs.sparkSession
    configure_arrow_batch_size(spark)
    broadcast_ratios = spark.sparkContext.broadcast(
        log_ratios(ngram_counts(target, buckets), ngram_counts(docs, buckets))
    )

    def compute_log_weights(texts: pa.Array) -> pa.Array:
        row_indices, bucket_ids = hashed_ngrams(texts, buckets)
        return pa.array(
            np.bincount(row_indices, broadcast_ratios.value[bucket_ids], len(texts)),
            pa.float64(),
        )

    log_weight = make_text_udf(compute_log_weights, "double")("text").alias(
        "log_weight"
    )
    gumbel_noise = (-log(-log(uniform(seed, "doc_id", "text")))).alias("noise")
    with scratch_tables(spark) as persist:
        weighted = persist(docs.select("doc_id", log_weight, gumbel_noise))
        ranked = with_global_row_number(
            weighted, [desc(col("log_weight") + col("noise")), "doc_id"]
        )
    rank = col("position")
    return ranked.select(
        "doc_id", "log_weight", rank.alias("rank"), (rank <= size).alias("selected")
    )


def ngram_counts(docs: DataFrame, buckets: int) -> np.ndarray:
    """Count the n-grams in each hash bucket. Each task pre-aggregates and emits at most one row per bucket."""
    partial_counts = docs.select("text").mapInArrow(
        partial(_count_partition_ngrams, buckets=buckets), "bucket int, ngrams bigint"
    )
    totals = (
        partial_counts.groupBy("bucket").agg(F.sum("ngrams").alias("ngrams")).toArrow()
    )
    return np.bincount(
        totals["bucket"].to_numpy(), totals["ngrams"].to_numpy(), buckets
    )


def log_ratios(target_counts: np.ndarray, raw_counts: np.ndarray) -> np.ndarray:
    """Return the log ratio of target probability to raw probability for each bucket."""
    raw_probs = (raw_counts + 1) / (raw_counts + 1).sum()
    smoothed_counts = target_counts + SMOOTHING * len(raw_probs) * raw_probs
    return np.log(smoothed_counts / smoothed_counts.sum() / raw_probs)


def hashed_ngrams(texts: pa.Array, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and hash bucket of every unigram and bigram, preserving case and punctuation."""
    words = Words(texts)
    bigram_starts = words.windows(2)
    hashes = np.concatenate(
        [
            words.hashes,
            mix64(
                words.hashes[bigram_starts] * GOLDEN_GAMMA
                + words.hashes[bigram_starts + 1]
            ),
        ]
    )
    return np.concatenate([words.owners, words.owners[bigram_starts]]), (
        hashes % buckets
    ).astype(np.int64)


def _count_partition_ngrams(
    batches: Iterator[pa.RecordBatch], buckets: int
) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(buckets, np.int64)
    for batch in slice_batches(batches):
        counts += np.bincount(
            hashed_ngrams(batch["text"], buckets)[1], minlength=buckets
        )
    nonempty_buckets = np.flatnonzero(counts)
    yield pa.record_batch(
        {
            "bucket": nonempty_buckets.astype(np.int32),
            "ngrams": counts[nonempty_buckets],
        }
    )
