"""Substring deduplication: use recompression to remove all but the first occurrence of each long passage.

Duplicates are detected in three passes, from coarse to fine. Each pass takes one shuffle and processes only the word
windows that earlier passes left unresolved:

1. **Long symbols**, up to whole texts. Every window inside a previously seen symbol is a duplicate. This resolves
   duplicate documents and the bulk of long passages with a few records each.
2. **Anchors**, one symbol from each window's interior. A window whose anchor occurs nowhere else is unique. This
   resolves unique text with roughly one record per seven windows.
3. **Individual windows**, for the remainder: mostly the boundaries of duplicate passages.

Two passages are treated as duplicates when two independent 64-bit hashes of their words both match.
"""

from collections.abc import Callable, Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, octet_length

from shipshelf.llm import recompression
from shipshelf.llm.arrays import (
    sizes_to_offsets,
    range_coverage_mask,
    group_offsets,
    flatten_list_array,
)
from shipshelf.llm.occurrences import (
    FIRST,
    PACKED_SCHEMA,
    REPEAT,
    pack_buffered,
    stretches_from,
)
from shipshelf.llm.tables import deduplicate_by_key, configure_arrow_batch_size
from shipshelf.llm.words import Words, slice_batches, make_text_udf

# Target bytes of text per task, whether it processes the text or the derived records. Shuffle block count is quadratic
# in the number of tasks, so smaller partitions would leave a large corpus bottlenecked on millions of tiny blocks.
PARTITION_BYTES = 48 << 20

# Base for the second window hash; any odd number works.
_SECOND_HASH_BASE = 0xD6E8FEB86659FD93

_WHITESPACE_TO_SPACE = bytes.maketrans(b"\t\n\v\f\r", b"     ")

# Maps words and their unresolved windows to spans, returned as (key, checksum, first window, window count).
KeyFn = Callable[
    [Words, np.ndarray, int], tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]
]


def remove_duplicate_substrings(docs_df: DataFrame, window: int = 20) -> DataFrame:
    """Remove every sequence of ``window`` consecutive words that also occurs earlier in the corpus.

    Words are split on ASCII whitespace and compared without normalization. Occurrences are ordered by ``doc_id``, then
    by start position, and all windows are evaluated against the original input. Returns one row per document with
    ``doc_id``, ``n_words``, ``n_removed`` and the remaining ``text``. Words are removed with their trailing whitespace.

    Null texts and texts shorter than the window are returned unchanged, and long texts are never truncated. Rows with
    a null ``doc_id`` are dropped; for duplicate IDs, the greatest ``text`` is used. Other columns are ignored, and
    empty input produces an empty result.
    """
    if window < 1:
        raise ValueError("a window has at least one word")
    spark = docs_df.sparkSession
    configure_arrow_batch_size(spark)
    texts_df = deduplicate_by_key(
        docs_df.select(col("doc_id").cast("bigint"), "text"), "doc_id", "text"
    )
    total_bytes = texts_df.agg(F.sum(octet_length("text"))).first()[0] or 0
    parallelism = spark.sparkContext.defaultParallelism
    num_partitions = parallelism * (total_bytes // (parallelism * PARTITION_BYTES) + 1)

    def find_matching_spans(
        df: DataFrame, key_fn: KeyFn, min_state: int, output_col: str
    ) -> DataFrame:
        def pack_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            return pack_buffered(
                num_partitions,
                (_fields(batch, key_fn, window) for batch in slice_batches(batches)),
            )

        spans_df = stretches_from(
            df.mapInArrow(pack_records, PACKED_SCHEMA), num_partitions, min_state
        )
        # Use sort-merge joins so that every join against the texts reuses the same shuffle.
        return spans_df.withColumnRenamed("stretches", output_col).hint("merge")

    partitioned_df = texts_df.repartition(num_partitions, "doc_id")
    annotated_df = partitioned_df.join(
        find_matching_spans(texts_df, _key_by_long_symbol, REPEAT, "copied"),
        "doc_id",
        "left",
    )
    candidates_df = partitioned_df.join(
        find_matching_spans(annotated_df, _key_by_anchor, FIRST, "suspect"), "doc_id"
    )
    annotated_df = annotated_df.join(
        find_matching_spans(candidates_df, _key_by_window, REPEAT, "repeated"),
        "doc_id",
        "left",
    )

    def remove_duplicate_spans(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return (_remove_spans(batch, window) for batch in slice_batches(batches))

    return annotated_df.mapInArrow(
        remove_duplicate_spans,
        "doc_id bigint, n_words bigint, n_removed bigint, text string",
    )


def words_digest(text: Column | str) -> Column:
    """Return the SHA-256 hex digest of a text's words joined by single spaces. Null is treated as empty text."""

    def hash_text(data: bytes) -> str:
        data = data.translate(_WHITESPACE_TO_SPACE).strip()
        while len(collapsed := data.replace(b"  ", b" ")) < len(data):
            data = collapsed
        return sha256(data).hexdigest()

    def hash_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                hash_text(data or b"")
                for data in texts.cast(pa.large_binary()).to_pylist()
            ],
            pa.string(),
        )

    return make_text_udf(hash_batch, "string")(text)


def _fields(batch: pa.RecordBatch, key_fn: KeyFn, window: int) -> dict[str, np.ndarray]:
    words = Words(batch["text"])
    windows = words.windows(window)
    if "copied" in batch.schema.names:
        windows = windows[~_within(words, batch["copied"])[windows]]
    if "suspect" in batch.schema.names:
        windows = windows[_within(words, batch["suspect"])[windows]]
    keys, checksums, starts, sizes = key_fn(words, windows, window)
    text_idx = words.owners[starts]
    doc_ids = batch["doc_id"].to_numpy()[text_idx]
    return {
        "key": keys,
        "check": checksums,
        "doc": doc_ids,
        "start": starts - words.bounds[text_idx],
        "size": sizes,
    }


def _key_by_long_symbol(words: Words, windows: np.ndarray, window: int):
    empty_arrays = (words.hashes[:0], windows[:0], windows[:0])
    names, starts, ends = map(
        np.concatenate,
        zip(empty_arrays, *recompression.iter_long_symbols(words, 2 * window)),
    )
    return names, words.fingerprints(starts, ends), starts, ends - starts - window + 1


def _key_by_anchor(words: Words, windows: np.ndarray, window: int):
    keys, anchor_starts = recompression.find_anchors(words, windows, window)
    offsets = group_offsets(keys, anchor_starts, windows - np.arange(len(windows)))
    return keys[offsets[:-1]], 0, windows[offsets[:-1]], np.diff(offsets)


def _key_by_window(words: Words, windows: np.ndarray, window: int):
    ends = windows + window
    return (
        words.fingerprints(windows, ends),
        words.fingerprints(windows, ends, _SECOND_HASH_BASE),
        windows,
        1,
    )


def _within(words: Words, spans: pa.ListArray, end_padding: int = 0) -> np.ndarray:
    """Return a mask of the words covered by their text's ``spans``, each extended by ``end_padding`` words."""
    flat_spans, offsets = flatten_list_array(spans)
    starts = flat_spans.field("start").to_numpy() + np.repeat(
        words.bounds[:-1], np.diff(offsets)
    )
    return range_coverage_mask(
        len(words), starts, starts + flat_spans.field("size").to_numpy() + end_padding
    )


def _remove_spans(batch: pa.RecordBatch, window: int) -> pa.RecordBatch:
    words = Words(batch["text"])
    is_duplicate = _within(words, batch["copied"], window - 1) | _within(
        words, batch["repeated"], window - 1
    )
    removed_counts = np.diff(sizes_to_offsets(is_duplicate)[words.bounds])
    data = np.frombuffer(words.data, np.uint8)
    cleaned_texts = []
    for row in np.flatnonzero(removed_counts):
        word_slice = slice(*words.bounds[row : row + 2])
        start = words.offsets[row]
        end = words.offsets[row + 1] - 1
        keep_mask = np.repeat(
            np.append(True, ~is_duplicate[word_slice]),
            np.diff(words.starts[word_slice], prepend=start, append=end),
        )
        cleaned_texts.append(data[start:end][keep_mask].tobytes())
    texts = pc.replace_with_mask(
        batch["text"],
        pa.array(removed_counts > 0),
        pa.array(cleaned_texts, batch["text"].type),
    )
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"],
            "n_words": words.counts,
            "n_removed": removed_counts,
            "text": texts,
        }
    )
