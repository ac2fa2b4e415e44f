"""Detect benchmark contamination in training text using BM25 retrieval and question/answer n-gram overlap.

Benchmark items are indexed in chunks of at most ``CHUNK_WORDS`` words. Each document is split into passages of twice
that length with 50% overlap, so a quoted chunk is always fully contained in one passage. Each passage is a query. A
chunk's BM25 score is normalized by the score of its own text, so a single threshold works for all items. Retrieval
ignores word order, so each candidate is then verified by n-gram overlap.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    ceil,
    coalesce,
    col,
    concat,
    floor,
    lit,
    log1p,
    monotonically_increasing_id,
    pmod,
    posexplode,
    regexp_extract,
    size,
    split,
    struct,
    trim,
    when,
    xxhash64,
)

from shipshelf.llm.arrays import (
    sizes_to_offsets,
    expand_ranges,
    to_list_array,
    group_start_mask,
)
from shipshelf.llm.tables import PersistFn, scratch_tables, configure_arrow_batch_size
from shipshelf.llm.wand import BlockMaxIndex
from shipshelf.llm.words import Words, slice_batches, make_text_udf
from shipshelf.operators.joins import broadcast_if_small, lookup_join, union_by_name
from shipshelf.sources.folders import materialize

CHUNK_WORDS = 64
# Approximate number of words per broadcast index shard. Each additional shard costs another pass over the documents.
SHARD_WORDS = 1_000_000
# Standard BM25 parameters for term frequency saturation and length normalization.
K1, B = 1.2, 0.75

# A word in an item counts as overlapping if it is part of an n-gram of this size that also occurs in the passage.
_OVERLAP_NGRAM_SIZE = 4
# A question or answer with this many overlapping words is enough to identify the item on its own.
_MIN_DISTINCTIVE_WORDS = 10
_LEAKS_SCHEMA = "doc_id bigint, text_hash bigint, item_id bigint, score double, question_overlap double, answer_overlap double"


@dataclass(frozen=True)
class _Shard:
    """The index for a subset of items, with its chunk-to-item mapping and the items' IDs and word hashes."""

    index: BlockMaxIndex
    item_of_piece: np.ndarray
    items: pa.Table


def split_question_answer(items: DataFrame) -> DataFrame:
    """Split ``text`` after the last question mark followed by a word, or else after two thirds of its words."""
    words = split(trim("text"), r"\s+")
    split_index = ceil(size(words) * 2 / 3).cast("int")
    pattern = r"(?s)^(.*\?)(.*[\p{L}\p{N}].*)$"
    fallback_parts = F.slice(words, 1, split_index), F.slice(
        words, split_index + 1, size(words)
    )
    question, answer = (
        when(
            col("text").rlike(pattern), regexp_extract("text", pattern, group)
        ).otherwise(array_join(part, " "))
        for group, part in enumerate(fallback_parts, 1)
    )
    return items.select("item_id", question.alias("question"), answer.alias("answer"))


def find_leaks(
    docs: DataFrame,
    items: DataFrame,
    min_score: float = 0.4,
    min_overlap: float = 0.6,
    shard_words: int = SHARD_WORDS,
) -> DataFrame:
    """Return one row per document and leaked item. ``items`` has ``item_id``, ``question`` and ``answer`` columns.

    An item is a candidate if it scores at least ``min_score``. It is confirmed if the fractions of question and answer
    words matched near the passage both reach ``min_overlap``, or if one does and covers at least ten words. Matching
    ignores case and punctuation. Returns ``doc_id``, ``text_hash``, ``item_id``, and the maximum ``score``,
    ``question_overlap`` and ``answer_overlap``. An overlap is null if that part has no words.

    Null or empty texts and items without words never match. Long texts are not truncated. Rows are keyed by ID and
    text, so null and duplicate IDs are safe; identical rows and items are deduplicated. Other columns are ignored.
    The result is empty if either input is empty.
    """
    if min_score <= 0:
        raise ValueError("the least score must be positive")
    spark = docs.sparkSession
    configure_arrow_batch_size(spark)
    texts = docs.select(
        col("doc_id").cast("bigint"), xxhash64("text").alias("text_hash"), "text"
    )
    hash_words = make_text_udf(_word_hashes, "array<bigint>")
    items = items.select(col("item_id").cast("bigint"), "question", "answer").distinct()
    items = items.withColumns(
        {"question": hash_words("question"), "answer": hash_words("answer")}
    )

    def find_shard_leaks(shard: _Shard) -> DataFrame:
        def search_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return (
                _find_batch_leaks(batch, shard, min_overlap)
                for batch in slice_batches(batches)
            )

        return persist(texts.mapInArrow(search_partition, _LEAKS_SCHEMA))

    with scratch_tables(spark) as persist:
        items = persist(items.withColumn("item", monotonically_increasing_id()))
        total_words = (
            items.agg(F.sum(size("question") + size("answer"))).first()[0] or 1
        )
        postings = persist(bm25_postings(items, persist))
        num_shards = math.ceil(total_words / shard_words)
        shard_filters = [
            pmod(F.hash("item"), lit(num_shards)) == shard_id
            for shard_id in range(num_shards)
        ]
        leaks = union_by_name(
            [
                find_shard_leaks(
                    _build_shard(
                        items.filter(in_shard), postings.filter(in_shard), min_score
                    )
                )
                for in_shard in shard_filters
            ]
        )
        max_metrics = [
            F.max(name).alias(name)
            for name in ("score", "question_overlap", "answer_overlap")
        ]
        return materialize(
            leaks.groupBy("doc_id", "text_hash", "item_id").agg(*max_metrics)
        )


def contamination_report(docs: DataFrame, items: DataFrame, **options) -> DataFrame:
    """Return ``doc_id``, ``contaminated``, ``n_items`` and the top ``find_leaks`` match for each input row."""
    best_match = F.max(
        struct("score", "question_overlap", "answer_overlap", "item_id")
    ).alias("best")
    leaks_by_doc = find_leaks(docs, items, **options).groupBy(
        struct("doc_id", "text_hash").alias("key")
    )
    join_key = struct(
        col("doc_id").cast("bigint").alias("doc_id"),
        xxhash64("text").alias("text_hash"),
    )
    joined = docs.select(join_key.alias("key")).join(
        leaks_by_doc.agg(F.count("*").alias("items"), best_match), "key", "left"
    )
    n_items = coalesce("items", lit(0))
    return joined.select(
        "key.doc_id",
        (n_items > 0).alias("contaminated"),
        n_items.alias("n_items"),
        "best.*",
    )


def drop_contaminated(docs: DataFrame, items: DataFrame, **options) -> DataFrame:
    """Drop the rows flagged by ``find_leaks``, preserving all columns."""
    leaks = broadcast_if_small(
        find_leaks(docs, items, **options).select("doc_id", "text_hash")
    )
    join_condition = docs["doc_id"].eqNullSafe(leaks["doc_id"]) & (
        xxhash64(docs["text"]) == leaks["text_hash"]
    )
    return docs.join(leaks, join_condition, "left_anti")


def bm25_postings(items: DataFrame, persist: PersistFn) -> DataFrame:
    """Compute the BM25 ``weight`` per ``item``, chunk (``piece``) and ``term``, using statistics over all items."""
    words = items.select(
        "item", concat("question", "answer").alias("words")
    ).withColumn("size", size("words"))
    exploded = words.select("item", "size", posexplode("words").alias("place", "term"))
    num_chunks = ceil(col("size") / CHUNK_WORDS)
    chunk_index = floor(col("place") * num_chunks / col("size"))
    chunk_length = col("size") / num_chunks
    term_counts = persist(
        exploded.groupBy(
            "item", chunk_index.alias("piece"), chunk_length.alias("length"), "term"
        ).count()
    )
    total_chunks, total_words = (
        total or 1 for total in words.agg(F.sum(num_chunks), F.sum("size")).first()
    )
    idf = log1p((total_chunks - F.count("*") + 0.5) / (F.count("*") + 0.5))
    with_idf = lookup_join(
        term_counts, term_counts.groupBy("term").agg(idf.alias("rarity")), ["term"]
    )
    length_norm = K1 * (1 - B + B * col("length") * total_chunks / total_words)
    weight = col("rarity") * col("count") * (K1 + 1) / (col("count") + length_norm)
    return with_idf.select("item", "piece", "term", weight.alias("weight"))


def _word_hashes(texts: pa.Array) -> pa.Array:
    words = Words.normalized(texts)
    return to_list_array(words.hashes.view(np.int64), words.bounds)


def _build_shard(items: DataFrame, postings: DataFrame, min_score: float) -> _Shard:
    items = items.toArrow().sort_by("item").combine_chunks()
    table = postings.toArrow().sort_by(
        [(name, "ascending") for name in ("item", "piece", "term")]
    )
    item_keys, chunk_indices, terms, weights = (
        table[name].to_numpy() for name in ("item", "piece", "term", "weight")
    )
    is_chunk_start = group_start_mask(item_keys, chunk_indices)
    chunk_ids = np.cumsum(is_chunk_start) - 1
    index = BlockMaxIndex(
        terms,
        chunk_ids,
        weights / np.bincount(chunk_ids, weights)[chunk_ids],
        min_score,
    )
    return _Shard(
        index,
        np.searchsorted(items["item"].to_numpy(), item_keys[is_chunk_start]),
        items,
    )


def _find_batch_leaks(
    batch: pa.RecordBatch, shard: _Shard, min_overlap: float
) -> pa.RecordBatch:
    words = Words.normalized(batch["text"])
    hashes = words.hashes.view(np.int64)
    passage_counts = np.maximum((words.counts - 1) // CHUNK_WORDS, 1)
    rows, passage_indices = expand_ranges(np.zeros_like(passage_counts), passage_counts)
    starts = words.bounds[rows] + passage_indices * CHUNK_WORDS
    ends = np.minimum(starts + 2 * CHUNK_WORDS, words.bounds[rows + 1])
    terms = shard.index.terms_of(hashes)
    term_offsets = sizes_to_offsets(terms >= 0)
    passages, term_indices = expand_ranges(term_offsets[starts], term_offsets[ends])

    leaks = []
    for passage, chunk, score in shard.index.search(
        passages, terms[terms >= 0][term_indices]
    ):
        row, item = rows[passage], shard.item_of_piece[chunk]
        parts = [
            shard.items[name][item].values.to_numpy().tolist()
            for name in ("question", "answer")
        ]
        margin = sum(map(len, parts))
        window = slice(
            *np.clip(
                [starts[passage] - margin, ends[passage] + margin],
                *words.bounds[row : row + 2],
            )
        )
        overlap_counts = [
            _count_overlapping_words(part, hashes[window].tolist()) for part in parts
        ]
        passing_counts = [
            count
            for count, part in zip(overlap_counts, parts)
            if count >= min_overlap * len(part)
        ]
        if (
            len(passing_counts) == len(parts)
            or max(passing_counts, default=0) >= _MIN_DISTINCTIVE_WORDS
        ):
            overlap_ratios = [
                count / len(part) if part else None
                for count, part in zip(overlap_counts, parts)
            ]
            leaks.append((row, item, score, *overlap_ratios))
    matched_rows, items, *metrics = zip(*leaks) if leaks else [()] * 5
    matched_rows = batch.select(["doc_id", "text_hash"]).take(
        pa.array(matched_rows, pa.int64())
    )
    columns = [
        *matched_rows.columns,
        shard.items["item_id"].take(pa.array(items, pa.int64())).combine_chunks(),
    ]
    names = [field.split()[0] for field in _LEAKS_SCHEMA.split(", ")]
    return pa.record_batch(
        columns + [pa.array(values, pa.float64()) for values in metrics], names
    )


def _count_overlapping_words(part: Sequence[int], text: Sequence[int]) -> int:
    """Count the words of ``part`` in n-grams shared with ``text``, where n is ``min(_OVERLAP_NGRAM_SIZE, len(part))``."""
    n = min(_OVERLAP_NGRAM_SIZE, len(part))
    text_ngrams = set(zip(*(text[offset:] for offset in range(n))))
    part_ngrams = enumerate(zip(*(part[offset:] for offset in range(n))))
    return len(
        {
            start + offset
            for start, ngram in part_ngrams
            if ngram in text_ngrams
            for offset in range(n)
        }
    )
