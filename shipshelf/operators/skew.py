"""Data skew handling: groups that are too large for one task are processed separately from the rest."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, desc, xxhash64

# Session config key and default for the row count at which a group is considered large.
LARGE_GROUP_CONF = "spark.shipshelf.largeGroupRows"
LARGE_GROUP_ROWS = 100_000
# Any group ranked below this cap holds less than 1/10,000 of the rows, which is a normal load for one task.
MAX_LARGE_GROUPS = 10_000

# Expected number of sampled rows for a group exactly at the size threshold.
_SAMPLES_PER_LARGE_GROUP = 100

Transformation = Callable[[DataFrame], DataFrame]


def apply_by_group_size(
    df: DataFrame, keys: Sequence[str], small: Transformation, large: Transformation
) -> DataFrame:
    """Apply ``large`` to the skewed groups of ``keys`` and ``small`` to the rest, then union the results.

    ``small`` receives rows partitioned by ``keys``, so all its steps share one shuffle. ``large`` must produce the
    same result without moving a whole group into one partition. Group sizes are estimated from a sample, but every
    row takes exactly one of the two paths, so a wrong estimate affects only performance.
    """
    key_hash = xxhash64(*keys)
    large_group_hashes = _find_large_groups(df, key_hash)
    if not large_group_hashes:
        return small(df.repartition(*keys))
    is_large = key_hash.isin(large_group_hashes)
    return small(df.filter(~is_large).repartition(*keys)).unionByName(
        large(df.filter(is_large))
    )


def _find_large_groups(df: DataFrame, key_hash: Column) -> list[int]:
    threshold = int(df.sparkSession.conf.get(LARGE_GROUP_CONF, str(LARGE_GROUP_ROWS)))
    fraction = min(_SAMPLES_PER_LARGE_GROUP / threshold, 1.0)
    sample_counts = df.sample(fraction, seed=0).groupBy(key_hash.alias("group")).count()
    largest = (
        sample_counts.filter(col("count") >= threshold * fraction)
        .orderBy(desc("count"))
        .take(MAX_LARGE_GROUPS)
    )
    return [row.group for row in largest]
