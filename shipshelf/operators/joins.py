"""Join and union helpers for large, skewed inputs."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    collect_list,
    collect_set,
    concat_ws,
    explode,
    length,
    lit,
    pmod,
    sort_array,
    struct,
    substring,
    transform,
    xxhash64,
)

# With a few short columns, this limit keeps a broadcast to tens of megabytes.
MAX_BROADCAST_ROWS = 500_000
# Bloom filters use one 64-bit word per four keys, capped at 32 megabytes.
MAX_FILTER_WORDS = 1 << 22


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to avoid a shuffle if ``df`` is small. Counts ``df``, which should be narrow and persisted."""
    return broadcast(df) if df.count() <= MAX_BROADCAST_ROWS else df


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union ``dfs`` by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``df``, whose join keys may be skewed, to ``lookup_df``, which has one row per key.

    Spark broadcasts ``lookup_df`` if it is small at runtime, and otherwise splits the skewed partitions of ``df``.
    Skew splitting requires both sides to come directly from a shuffle, which is not the case if ``lookup_df`` was
    just aggregated by the same keys. Adding a hash of the keys to the join condition forces a separate shuffle.
    """
    key_hash = F.hash(*[col(key).cast("string") for key in keys])
    joined = df.withColumn("_digest", key_hash).join(
        lookup_df.withColumn("_digest", key_hash), [*keys, "_digest"], how
    )
    return joined.drop("_digest")


class KeyFilter:
    """A two-phase semi join that drops most rows of a large table before they are processed or shuffled.

    ``lookup_df`` is counted and should be persisted. If it is small, ``narrow`` is an exact broadcast semi join on
    ``keys``. Otherwise it applies a Bloom filter of bounded size, and ``confirm`` removes the false positives.
    """

    def __init__(
        self,
        lookup_df: DataFrame,
        keys: Sequence[str],
        max_broadcast_rows: int = MAX_BROADCAST_ROWS,
    ):
        self._keys = list(keys)
        self._entries = lookup_df.select(*keys)
        count = self._entries.count()
        self._words = (
            0 if count <= max_broadcast_rows else min(count // 4 + 1, MAX_FILTER_WORDS)
        )

    def narrow(self, df: DataFrame) -> DataFrame:
        """Prefilter ``df``, without shuffling it, to the rows whose keys may be in the lookup table."""
        if not self._words:
            return df.join(broadcast(self._entries), self._keys, "left_semi")
        word_index, bitmask = self._probe()
        zero_words = df.sparkSession.range(self._words).select(
            col("id").alias("word"), lit(0).alias("bits")
        )
        words = (
            zero_words.union(self._entries.select(word_index, bitmask))
            .groupBy("word")
            .agg(bit_or("bits").alias("bits"))
        )
        bloom = words.agg(
            sort_array(collect_list(struct("word", "bits")))["bits"]
        ).scalar()
        return df.filter(bloom[word_index].bitwiseAND(bitmask) == bitmask)

    def confirm(self, candidates: DataFrame) -> DataFrame:
        """Remove Bloom filter false positives from the output of ``narrow``."""
        return (
            lookup_join(candidates, self._entries, self._keys, "left_semi")
            if self._words
            else candidates
        )

    def _probe(self) -> tuple[Column, Column]:
        """Return a key's word index in the Bloom filter and the mask of its four hash bits in that word."""
        keys = [col(key).cast("string") for key in self._keys]
        one = lit(1).cast("bigint")
        bits = [
            call_function("shiftleft", one, F.hash(lit(seed), *keys).bitwiseAND(63))
            for seed in range(4)
        ]
        return pmod(xxhash64(*keys), lit(self._words)).cast("int"), reduce(
            lambda a, b: a.bitwiseOR(b), bits
        )


def join_on_prefix(
    df: DataFrame, text_col: str, prefixes: DataFrame, prefix_col: str
) -> DataFrame:
    """Join each row to every distinct non-empty value of ``prefix_col`` that its ``text_col`` starts with.

    A join on ``startswith`` would compare all pairs. Instead, each text is exploded into candidate prefixes for an
    equi-join, keeping only those whose length and last character match a known prefix. That filter has one entry per
    length, regardless of the number of prefixes.
    """
    distinct_prefixes = (
        prefixes.filter(col(prefix_col) != "").select(prefix_col).distinct()
    )
    signatures = (
        distinct_prefixes.groupBy(length(prefix_col).alias("length"))
        .agg(concat_ws("", collect_set(substring(prefix_col, -1, 1))).alias("endings"))
        .agg(collect_list(struct("length", "endings")))
    )
    matching_signatures = F.filter(
        "_shapes",
        lambda sig: (sig.length <= length(text_col))
        & sig.endings.contains(substring(text_col, sig.length, 1)),
    )
    text_prefixes = transform(
        matching_signatures, lambda sig: substring(text_col, 1, sig.length)
    )
    candidates = (
        df.withColumn("_shapes", signatures.scalar())
        .withColumn(prefix_col, explode(text_prefixes))
        .drop("_shapes")
    )
    return lookup_join(candidates, distinct_prefixes, [prefix_col], "left_semi")
