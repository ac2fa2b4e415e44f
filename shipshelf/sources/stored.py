"""Plain Parquet tables with idempotent writes, so interrupted jobs can rerun without losing or duplicating rows.

Each table supports one writer at a time. Any Parquet reader can read it between writes.
"""

import secrets
from collections.abc import Callable, Collection, Sequence
from functools import cached_property, partial

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, lit, pmod, struct, to_json, xxhash64
from pyspark.sql.types import StructType

from shipshelf.functions.documents import LOSSLESS_JSON_OPTIONS
from shipshelf.operators.concurrent import run_concurrently
from shipshelf.operators.joins import lookup_join, union_by_name
from shipshelf.operators.ranking import last_per_group
from shipshelf.sources.folders import Folder, materialize

# Session config key for the bucket count of a new table. Defaults to one bucket per cluster core.
BUCKETS_SETTING = "spark.shipshelf.keyBuckets"

# Prefix of a bucketed table's partition column. The name ends in the bucket count, which is thus fixed at creation.
_BUCKET_PREFIX = "bucket_of_"
# Marker files in a staging folder. The last is suffixed with the value of a partition that the change leaves empty.
_READY = "_READY"
_PUBLISHED = "_PUBLISHED"
_EMPTIED_MARKER_PREFIX = "_EMPTIED_"


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as empty, so joins with it are optimized away."""
    return (
        spark.range(1)
        .select(*[lit(None).cast(field.dataType).alias(field.name) for field in schema])
        .limit(0)
    )


def write_table(
    rows: DataFrame, folder: Folder, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Overwrite a table with ``rows`` and return it as read back from storage.

    The write does not shuffle, so the ``partition_by`` columns should have low cardinality.
    """
    table = StoredTable(folder, rows.schema, partition_by=partition_by)
    table.overwrite(rows)
    return table.read()


def append_new(
    rows: DataFrame,
    folder: Folder,
    keys: Sequence[str],
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Append the ``rows`` whose keys are not yet in the table, and return the full table."""
    table = StoredTable(folder, rows.schema, keys, partition_by)
    table.append_new(rows)
    return table.read()


def upsert(
    rows: DataFrame, folder: Folder, keys: Sequence[str], version: Sequence[str] = ()
) -> DataFrame:
    """Upsert ``rows`` using ``StoredTable.upsert`` and return the full table."""
    table = StoredTable(folder, rows.schema, keys)
    table.upsert(rows, version)
    return table.read()


class StoredTable:
    """A Parquet table with a declared schema and non-null ``keys``. A table without keys can only be overwritten.

    Rows with the same key must have the same value in the first partition column, which is a date or an integer.
    Without a partition column, rows are hash-bucketed on the first key column. Either way, a change reads and writes
    only the affected partitions. ``sort_by`` sorts the rows across the files of a partition.

    A change that depends on existing rows is first written to a staging folder next to the table, then published by
    overwriting the affected partitions. If publishing is interrupted, the next access to the table completes it.
    """

    def __init__(
        self,
        folder: Folder,
        schema: StructType | str,
        keys: Sequence[str] = (),
        partition_by: Sequence[str] = (),
        sort_by: Sequence[str] = (),
    ):
        self.folder = folder
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self.keys = list(keys)
        self.sort_by = list(sort_by)
        self._partition_by = list(partition_by)
        self._is_bucketed = bool(keys) and not partition_by
        self._staging = Folder(folder.spark, f"{folder.path}.staging")

    def exists(self) -> bool:
        """Finish publishing any interrupted change, then return whether the table exists."""
        for name, _ in self._staging.find(f"*/{_READY}"):
            if not (self._staging / name / _PUBLISHED).exists():
                self._publish(self._staging / name)
        return self.folder.exists()

    def read(self, partitions: Collection | None = None) -> DataFrame:
        """Read the full table or only the given partitions. A missing table reads as empty."""
        if not self.exists():
            return empty_dataframe(self.folder.spark, self.schema)
        rows = self._load(self.folder)
        return (
            rows if partitions is None else rows.filter(self._within(partitions))
        ).select(self.schema.names)

    def partitions_of(self, rows: DataFrame) -> set:
        """Return the distinct values of the first partition column in ``rows``, or their bucket IDs if bucketed."""
        return {
            value
            for (value,) in self._placed(rows)
            .select(self._layout[0])
            .distinct()
            .collect()
        }

    def overwrite(self, rows: DataFrame) -> None:
        """Overwrite the table with ``rows``, which must not be derived from this table."""
        self.exists()
        self._overwrite(rows, "static")

    def append_new(self, rows: DataFrame) -> None:
        """Append the ``rows`` whose keys are not yet in the table."""
        if self.exists():
            rows = materialize(rows)
            rows = rows.join(self._matching(rows), self.keys, "left_anti")
        self._append(rows, self.folder)

    def upsert(self, rows: DataFrame, version: Sequence[str] = ()) -> None:
        """Insert ``rows``, replacing existing rows with the same keys.

        With ``version`` columns, ``rows`` must be unique by key, and an existing row with a higher version is kept.
        """

        def keep_latest_version(
            existing: DataFrame, incoming: DataFrame, _: DataFrame
        ) -> DataFrame:
            candidates = union_by_name(
                [existing, incoming.withColumn("_incoming", lit(True))]
            )
            return last_per_group(candidates, self.keys, [*version, "_incoming"])

        self._merge(rows, None, keep_latest_version if version else self._replaced)

    def replace_keys(self, rows: DataFrame, outdated: DataFrame | None = None) -> None:
        """Delete existing rows whose keys appear in ``rows`` or ``outdated``, then insert ``rows``.

        ``outdated`` must contain the key columns and the first partition column. New keys and keys whose rows are
        unchanged don't trigger a file rewrite.
        """
        self._merge(rows, outdated, self._replaced)

    def delete(self, condition: Column) -> None:
        """Physically delete the rows for which ``condition`` is true."""
        partitions = self.partitions_of(self.read().filter(condition))
        self._rewrite(
            partitions,
            lambda existing: existing.filter(~condition | condition.isNull()),
        )

    def delete_matching(self, delete_keys: DataFrame) -> None:
        """Delete rows that match ``delete_keys`` on all of its columns. ``delete_keys`` must be deduplicated."""
        partitions = self.partitions_of(
            lookup_join(self.read(), delete_keys, delete_keys.columns, "left_semi")
        )
        self._rewrite(
            partitions,
            lambda existing: lookup_join(
                existing, delete_keys, delete_keys.columns, "left_anti"
            ),
        )

    @cached_property
    def _layout(self) -> list[str]:
        """The table's physical partition columns."""
        if not self._is_bucketed:
            return self._partition_by
        if bucket_dirs := self.folder.find(f"{_BUCKET_PREFIX}*") or self._staging.find(
            f"*/{_BUCKET_PREFIX}*"
        ):
            return [bucket_dirs[0][-1].partition("=")[0]]
        if self.folder.find("*.parquet"):
            raise ValueError(
                f"{self.folder.path} holds a table without buckets; choose a new output folder"
            )
        spark = self.folder.spark
        return [
            _BUCKET_PREFIX
            + spark.conf.get(
                BUCKETS_SETTING, str(spark.sparkContext.defaultParallelism)
            )
        ]

    def _placed(self, rows: DataFrame) -> DataFrame:
        if not self._is_bucketed:
            return rows
        (col_name,) = self._layout
        key_hash = xxhash64(col(self.keys[0]).cast("string"))
        return rows.withColumn(
            col_name,
            pmod(key_hash, lit(int(col_name.removeprefix(_BUCKET_PREFIX)))).cast("int"),
        )

    def _matching(self, rows: DataFrame) -> DataFrame:
        """Return existing rows whose keys are in ``rows``. A small batch is broadcast to avoid shuffling the table."""
        return self.read(self.partitions_of(rows)).join(
            rows.select(self.keys).distinct(), self.keys, "left_semi"
        )

    def _replaced(
        self, existing: DataFrame, incoming: DataFrame, changed_keys: DataFrame
    ) -> DataFrame:
        return lookup_join(existing, changed_keys, self.keys, "left_anti").unionByName(
            incoming
        )

    def _merge(
        self,
        rows: DataFrame,
        outdated: DataFrame | None,
        merge_fn: Callable[..., DataFrame],
    ) -> None:
        """Rewrite partitions holding a changed key with ``merge_fn(existing, incoming, changed_keys)``; append the rest."""
        if self.exists():
            rows = materialize(rows.select(self.schema.names))
            changes = materialize(self._changes(rows, outdated))
            needs_rewrite = dict(
                self._placed(changes)
                .groupBy(self._layout[0])
                .agg(bool_or("_stored"))
                .collect()
            )
            partitions_to_rewrite = {
                partition
                for partition, has_stored_key in needs_rewrite.items()
                if has_stored_key
            }
            if partitions_to_rewrite and not self._is_bucketed:
                # A record may move between date partitions, so rewrite them together. Buckets are independent.
                partitions_to_rewrite = set(needs_rewrite)
            changed_keys = changes.select(self.keys)
            rows = self._placed(lookup_join(rows, changed_keys, self.keys, "left_semi"))
            incoming = rows.filter(self._within(partitions_to_rewrite)).select(
                self.schema.names
            )
            self._rewrite(
                partitions_to_rewrite,
                lambda existing: merge_fn(existing, incoming, changed_keys),
            )
            if partitions_to_rewrite == needs_rewrite.keys():
                return
            rows = rows.filter(~self._within(partitions_to_rewrite))
        self._append(rows, self.folder)

    def _changes(self, rows: DataFrame, outdated: DataFrame | None) -> DataFrame:
        """Return the inserted, updated and deleted keys, with ``_stored`` flagging those already in the table.

        Row hashes are summed per key, positive for incoming and negative for stored rows, so identical rows cancel out.
        """
        group_cols = list(dict.fromkeys(self.keys + self._partition_by[:1]))
        candidate_keys = union_by_name(
            df.select(group_cols) for df in (rows, outdated) if df is not None
        )
        digest = xxhash64(
            to_json(struct(*self.schema.names), LOSSLESS_JSON_OPTIONS)
        ).cast("decimal(20,0)")
        signed_digests = union_by_name(
            df.select(
                *group_cols,
                lit(is_stored).alias("_stored"),
                (-digest if is_stored else digest).alias("_digest"),
            )
            for df, is_stored in ((rows, False), (self._matching(candidate_keys), True))
        )
        deltas = signed_digests.groupBy(group_cols).agg(
            bool_or("_stored").alias("_stored"), F.sum("_digest").alias("_balance")
        )
        return deltas.filter(col("_balance") != 0)

    def _rewrite(
        self, partitions: set, transform_fn: Callable[[DataFrame], DataFrame]
    ) -> None:
        if not partitions:
            return
        with self._staging.temporary_child() as staging_dir:
            self._append(transform_fn(self.read(partitions)), staging_dir)
            non_empty_partitions = {
                name.partition("=")[2]
                for (name,) in staging_dir.find(f"{self._layout[0]}=*")
            }
            for value in set(map(str, partitions)) - non_empty_partitions:
                staging_dir.mark(_EMPTIED_MARKER_PREFIX + value)
            staging_dir.mark(_READY)
            self._publish(staging_dir)

    def _publish(self, staging_dir: Folder) -> None:
        self._overwrite(self._load(staging_dir), "dynamic")
        # Dynamic partition overwrite skips partitions that receive no rows, so overwrite each of those separately.
        emptied = [
            name.removeprefix(_EMPTIED_MARKER_PREFIX)
            for (name,) in staging_dir.find(f"{_EMPTIED_MARKER_PREFIX}*")
        ]
        run_concurrently(
            self.folder.spark,
            [partial(self._write_empty, partition) for partition in emptied],
        )
        staging_dir.mark(_PUBLISHED)

    def _write_empty(self, partition: str) -> None:
        """Overwrite a partition with a zero-row file, so that other tools can still infer the schema."""
        partition_col, *subpartition_cols = self._layout
        empty_df = empty_dataframe(self.folder.spark, self.schema).drop(partition_col)
        empty_df.write.partitionBy(*subpartition_cols).mode("overwrite").parquet(
            (self.folder / f"{partition_col}={partition}").path
        )

    def _within(self, partitions: Collection) -> Column:
        return col(self._layout[0]).isin(list(partitions))

    def _load(self, folder: Folder) -> DataFrame:
        schema = (
            StructType([*self.schema]).add(self._layout[0], "integer")
            if self._is_bucketed
            else self.schema
        )
        return folder.spark.read.schema(schema).parquet(folder.path)

    def _append(self, rows: DataFrame, folder: Folder) -> None:
        rows = self._placed(rows.select(self.schema.names))
        if not self.sort_by:
            # Rebalance on the partition columns to avoid small files; Spark splits oversized partitions.
            rows = rows.hint("rebalance", *self._layout)
        # Appends with the same attempt ID share a temporary folder, so one could commit files left by a killed write.
        write_options = {"mapreduce.job.application.attempt.id": secrets.randbits(31)}
        self._writer(rows).mode("append").options(**write_options).parquet(folder.path)
        if (
            self._is_bucketed
            and folder is self.folder
            and not folder.find(f"{_BUCKET_PREFIX}*")
        ):
            self._write_empty("0")

    def _overwrite(self, rows: DataFrame, mode: str) -> None:
        writer = self._writer(self._placed(rows.select(self.schema.names)))
        writer.mode("overwrite").option("partitionOverwriteMode", mode).parquet(
            self.folder.path
        )

    def _writer(self, rows: DataFrame) -> DataFrameWriter:
        if self.sort_by:
            rows = rows.orderBy(*self._layout, *self.sort_by)
        return rows.write.partitionBy(*self._layout)
