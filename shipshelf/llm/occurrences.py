"""Find text spans that share a key across the corpus, and identify the first occurrence of each key.

Every sentence produces several span records, so they are packed many to a row for the shuffle. Each batch of texts
sends only its first record for a key to that key's partition. Its other records are duplicates regardless of the rest
of the corpus, and can go to any partition. This avoids skew even when a hot key covers a third of the corpus.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_list, struct

from shipshelf.llm.arrays import (
    sizes_to_offsets,
    group_offsets,
    mix64,
    group_start_mask,
)

PACKED_SCHEMA = "partition int, records binary"
RECORD_DTYPE = np.dtype(
    [
        ("key", "u8"),
        ("check", "u8"),
        ("doc", "i8"),
        ("start", "i4"),
        ("size", "i4"),
        ("state", "u1"),
    ]
)

# Record states, as known so far: unique key; first occurrence of a duplicated key; duplicate of an earlier record.
ALONE, FIRST, REPEAT = 0, 1, 2

# Buffer size in records. Before the shuffle, a task packs its records when the buffer fills. After the shuffle, a
# partition deduplicates when the buffer fills with new records, keeping only the first for each key.
_RECORDS_AT_ONCE = 1 << 19


def pack_buffered(
    num_partitions: int, parts: Iterator[dict[str, np.ndarray]]
) -> Iterator[pa.RecordBatch]:
    """Buffer the fields of multiple ``parts`` and pack them together.

    Each flush emits one row per partition, and the partition count grows with the corpus. Packing each small part
    separately would make the row count quadratic in the corpus size.
    """

    def pack_buffer(buffer: list[dict[str, np.ndarray]]) -> pa.RecordBatch:
        return pack_records(
            num_partitions,
            **{
                name: np.concatenate([part[name] for part in buffer])
                for name in buffer[0]
            },
        )

    buffer, count = [], 0
    for part in parts:
        buffer.append(dict(zip(part, np.broadcast_arrays(*part.values()))))
        if (count := count + len(part["key"])) >= _RECORDS_AT_ONCE:
            yield pack_buffer(buffer)
            buffer, count = [], 0
    if count:
        yield pack_buffer(buffer)


def pack_records(num_partitions: int, **fields: np.ndarray) -> pa.RecordBatch:
    """Pack record ``fields`` into ``PACKED_SCHEMA`` rows. Duplicates must match on both ``key`` and ``check``."""
    records = np.zeros(len(fields["key"]), RECORD_DTYPE)
    for name, values in fields.items():
        records[name] = values
    is_duplicate = _mark_duplicates(records)["state"] == REPEAT
    first_records = records.compress(~is_duplicate)
    duplicates = _merge_adjacent_duplicates(records.compress(is_duplicate))
    records = _concat_records([first_records, duplicates])
    partition_ids = (
        np.concatenate([mix64(first_records["key"]), mix64(duplicates["doc"])])
        % num_partitions
    )
    # NumPy sorts narrow integers in linear time.
    partition_ids = partition_ids.astype(np.min_scalar_type(num_partitions))
    order = np.argsort(partition_ids, kind="stable")
    offsets = group_offsets(partition_ids[order])
    buffers = [
        None,
        pa.py_buffer((offsets * RECORD_DTYPE.itemsize).astype(np.int32)),
        pa.py_buffer(records.take(order)),
    ]
    packed = pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)
    return pa.record_batch(
        {
            "partition": partition_ids[order[offsets[:-1]]].astype(np.int32),
            "records": packed,
        }
    )


def stretches_from(packed: DataFrame, num_partitions: int, min_state: int) -> DataFrame:
    """Return the spans whose final state is at least ``min_state``, as a ``stretches`` array per ``doc_id``."""

    def resolve_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        first_records = np.empty(0, RECORD_DTYPE)
        pending = []
        for batch in batches:
            pending.append(
                np.frombuffer(b"".join(batch["records"].to_pylist()), RECORD_DTYPE)
            )
            if sum(map(len, pending)) >= max(len(first_records), _RECORDS_AT_ONCE):
                records = _mark_duplicates(_concat_records([first_records, *pending]))
                first_records = records.compress(records["state"] != REPEAT)
                pending = []
                yield _to_span_batch(records.compress(records["state"] == REPEAT))
        records = (
            _mark_duplicates(_concat_records([first_records, *pending]))
            if pending
            else first_records
        )
        yield _to_span_batch(records.compress(records["state"] >= min_state))

    spans = packed.repartitionById(num_partitions, "partition").mapInArrow(
        resolve_partition, "doc_id bigint, start int, size int"
    )
    # A document's spans are spread across all partitions, so partial aggregation before the shuffle would save nothing.
    by_document = spans.repartition(num_partitions, "doc_id").groupBy("doc_id")
    return by_document.agg(collect_list(struct("start", "size")).alias("stretches"))


def _concat_records(parts: list[np.ndarray]) -> np.ndarray:
    """Concatenate record arrays, copying raw bytes rather than individual fields."""
    return np.concatenate([part.view(np.uint8) for part in parts]).view(RECORD_DTYPE)


def _mark_duplicates(records: np.ndarray) -> np.ndarray:
    """Update, in place, the state of the records that are not yet marked as duplicates."""
    pending = np.flatnonzero(records["state"] != REPEAT)
    keys = records["key"][pending]
    order = np.argsort(keys)
    is_group_start = group_start_mask(keys[order])
    candidate_indices = pending[order[~(is_group_start & np.roll(is_group_start, -1))]]
    candidates = records.take(candidate_indices)
    if len(group_offsets(candidates["key"])) < len(
        offsets := group_offsets(candidates["key"], candidates["check"])
    ):
        candidate_indices = candidate_indices[
            np.lexsort([candidates["check"], candidates["key"]])
        ]
        candidates = records.take(candidate_indices)
        offsets = group_offsets(candidates["key"], candidates["check"])
    in_first_doc = candidates["doc"] == np.repeat(
        np.minimum.reduceat(candidates["doc"], offsets[:-1]), np.diff(offsets)
    )
    sort_keys = np.where(
        in_first_doc,
        candidates["start"].astype(np.int64) << 32 | candidate_indices,
        np.iinfo(np.int64).max,
    )
    first_indices = np.minimum.reduceat(sort_keys, offsets[:-1]) & 0xFFFFFFFF
    states = np.where(np.diff(offsets) > 1, FIRST, records["state"][first_indices])
    records["state"][candidate_indices] = REPEAT
    records["state"][first_indices] = states
    return records


def _merge_adjacent_duplicates(duplicates: np.ndarray) -> np.ndarray:
    """Merge each run of contiguous duplicate spans in a document into one record, zeroing the now unneeded keys."""
    run_starts = group_offsets(
        duplicates["doc"],
        duplicates["start"] - sizes_to_offsets(duplicates["size"])[:-1],
    )[:-1]
    merged = duplicates.take(run_starts)
    merged["size"], merged["key"], merged["check"] = (
        np.add.reduceat(duplicates["size"], run_starts),
        0,
        0,
    )
    return merged


def _to_span_batch(records: np.ndarray) -> pa.RecordBatch:
    records = records.take(np.argsort(records["doc"]))
    return pa.record_batch(
        [records[name].copy() for name in ("doc", "start", "size")],
        ["doc_id", "start", "size"],
    )
