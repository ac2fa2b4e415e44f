"""Mix sources to target weights using only built-in DataFrame functions.

Each source gets a word budget. It is filled first with full epochs of the source, and the remainder by weighted
sampling without replacement (Efraimidis and Spirakis, 2006): each document draws an exponential key divided by its
quality weight, and documents are selected in ascending key order until they fill the remaining budget.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    count,
    explode,
    floor,
    greatest,
    least,
    lit,
    log,
    nanvl,
    regexp_count,
    sequence,
    sqrt,
    struct,
    try_divide,
    when,
)

from shipshelf.llm.tables import (
    WORD_PATTERN,
    deduplicate_by_key,
    scratch_tables,
    uniform,
)
from shipshelf.operators.joins import broadcast_if_small
from shipshelf.operators.ordered import preceding_window, with_global_row_number
from shipshelf.sources.folders import materialize

LEAST_QUALITY, MOST_QUALITY = 1e-9, 1e9
# Characters that are rare in prose and frequent in tables, markup and spam.
SYMBOL_PATTERN = r"[!#$%&*<>^{|}~]"

# Weights keyed by source name, or a list assigned round-robin to the sources in name order.
Weights = Mapping[str | None, float] | Sequence[float]


def plan_mix(
    docs: DataFrame,
    weights: Weights,
    total: float = 1.0,
    most_epochs: float = 2,
    quality: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Compute how many copies of each document go into a mix of ``total`` times the corpus word count.

    The word budget is split across sources by ``weights``. Each source is capped at ``most_epochs`` times its size,
    and the excess is redistributed. Documents are never split, so a source misses its target by at most half a
    document. ``quality`` is the sampling weight in the final, partial epoch; by default it falls with symbol density.

    Returns one row per input row with ``doc_id``, ``size``, ``source_size``, the source's ``target``, the words
    ``taken``, ``copies`` and ``source``. A null text has size 0, and empty documents appear only in full epochs. Null
    is treated as a separate source that sorts last. Sources missing from ``weights`` get no budget, and a null or
    non-positive quality is clamped to the minimum. Rows with null or duplicate ids each count as a document. The plan
    is deterministic for a given input and ``seed``; other columns are ignored, and empty input gives an empty plan.
    """
    size = coalesce(regexp_count("text", lit(WORD_PATTERN)), lit(0)).cast("long")
    if quality is None:
        quality = 1 / (
            1 + try_divide(10 * regexp_count("text", lit(SYMBOL_PATTERN)), size)
        )
    quality = least(
        greatest(nanvl(quality, lit(0.0)), lit(LEAST_QUALITY)), lit(MOST_QUALITY)
    )
    sampling_key = -log(uniform(seed, "doc_id", "text")) / quality
    with scratch_tables(docs.sparkSession) as persist:
        keyed_docs = persist(
            docs.select(
                "doc_id", "source", size.alias("size"), sampling_key.alias("key")
            )
        )
        sources = keyed_docs.groupBy("source").agg(
            F.sum("size").alias("source_size"), count("*").alias("documents")
        )
        sources = with_global_row_number(
            persist(sources), [asc_nulls_last("source")]
        ).withColumn("weight", _source_weight(weights))
        budgets = broadcast_if_small(
            _with_target_words(sources, total, most_epochs).withColumnRenamed(
                "source", "name"
            )
        )
        with_running_totals = _with_preceding_word_count(
            keyed_docs.join(budgets, col("source").eqNullSafe(col("name")))
        )
        full_epochs = coalesce(floor(try_divide("target", "source_size")), lit(0))
        remaining_budget = col("target") - full_epochs * col("source_size")
        is_sampled = (col("size") > 0) & (
            col("ahead") + col("size") / 2 <= remaining_budget
        )
        copies = full_epochs + is_sampled.cast("long")
        words_taken = (copies * col("size")).alias("taken")
        return materialize(
            with_running_totals.select(
                "doc_id",
                "size",
                "source_size",
                "target",
                words_taken,
                copies.alias("copies"),
                "source",
            )
        )


def build_mix(docs: DataFrame, weights: Weights, **options) -> DataFrame:
    """Build the mix by repeating each document according to ``plan_mix``, with a 1-based ``epoch`` column.

    Rows with a null id are dropped, and the rest are deduplicated by id. An existing ``epoch`` column is overwritten.
    """
    docs = deduplicate_by_key(docs, "doc_id", "text")
    plan = (
        plan_mix(docs, weights, **options)
        .filter(col("copies") > 0)
        .select("doc_id", "copies")
    )
    selected = docs.select("doc_id", struct("*").alias("row")).join(
        broadcast_if_small(plan), "doc_id"
    )
    repeated = selected.select(
        "row", explode(sequence(lit(1), col("copies").cast("int"))).alias("epoch")
    )
    return repeated.select(
        col("row").withField("epoch", col("epoch")).alias("row")
    ).select("row.*")


def _source_weight(weights: Weights) -> Column:
    if (
        min(weights.values() if isinstance(weights, Mapping) else weights, default=-1)
        < 0
    ):
        raise ValueError("there must be weights, and none may be negative")
    if isinstance(weights, Mapping):
        cases = [
            when(col("source").eqNullSafe(name), float(weight))
            for name, weight in weights.items()
        ]
        return coalesce(*cases, lit(0.0))
    return lit([float(weight) for weight in weights])[
        ((col("position") - 1) % len(weights)).cast("int")
    ]


def _with_target_words(
    sources: DataFrame, total: float, most_epochs: float
) -> DataFrame:
    """Add ``target`` by water-filling: raise the words per unit weight until uncapped sources use up the budget."""
    weight = col("weight")
    cap = col("source_size") * float(most_epochs)
    level = 0.0
    while True:
        is_capped = (weight > 0) & (weight * level >= cap)
        remaining_budget = total * F.sum("source_size") - F.sum(
            when(is_capped, cap).otherwise(0.0)
        )
        (next_level,) = sources.agg(
            try_divide(remaining_budget, F.sum(when(~is_capped, weight)))
        ).first()
        if next_level is None or next_level <= level:
            return sources.withColumn("target", least(weight * level, cap))
        level = next_level


def _with_preceding_word_count(keyed_docs: DataFrame) -> DataFrame:
    """Add ``ahead``, the total word count of the documents in the same source that have smaller sampling keys.

    To avoid shuffling a whole source into one partition, keys are bucketed into log-scale bands. Regardless of the
    quality weights, a band then holds fewer documents than the square root of its source's document count. One
    running total is computed across the bands, and another within each band.
    """
    banded = keyed_docs.withColumn("band", floor(log("key") * sqrt("documents")))
    band_offset = F.sum("size").over(preceding_window(["position"], ["band"]))
    band_totals = banded.groupBy("position", "band").agg(F.sum("size").alias("size"))
    with_offsets = banded.join(
        band_totals.select("position", "band", band_offset.alias("opening")),
        ["position", "band"],
    )
    offset_in_band = F.sum("size").over(
        preceding_window(["position", "band"], ["key", "doc_id", "size"])
    )
    return with_offsets.withColumn(
        "ahead", coalesce("opening", lit(0)) + coalesce(offset_in_band, lit(0))
    )
