"""Collapse texts that are equivalent for similarity comparison, such as one template filled in with different names.

A text is represented by its edits: the shingles in which it differs from its cluster's centre. An edit is private if
no other text in the cluster has it, so it adds one to the distance to every other text, whichever shingle it is. Texts
with the same size, shared edits and number of private edits form a twin group. They are equally similar to any third
text, so only one representative is compared, and a large cluster's cost scales with its twin groups, not its texts.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    sha2,
    struct,
    to_json,
    unhex,
    when,
)

from shipshelf.llm.tables import PersistFn
from shipshelf.operators.joins import lookup_join


class TwinGroups:
    """Twin groups of persisted ``texts`` with ``doc_id``, ``root``, ``copies``, ``n_shingles`` and ``edits``."""

    def __init__(self, texts: DataFrame, persist: PersistFn):
        self._texts = texts
        self._members = persist(_with_twin_group(texts))
        aggregations = F.min("doc_id").alias("first"), F.sum("copies").alias("total")
        self._kinds = persist(self._members.groupBy("kind").agg(*aggregations))

    def representatives(self) -> DataFrame:
        """Return the text with the lowest ``doc_id`` in each twin group, with ``copies`` summed over the group."""
        group_totals = self._kinds.select(
            col("first").alias("doc_id"), col("total").alias("copies")
        )
        return self._texts.drop("copies", "n_shingles", "edits").join(
            group_totals, "doc_id"
        )

    def further_links(
        self, representative_links: DataFrame, threshold: float
    ) -> DataFrame:
        """Return the ``doc_id``, ``least`` and ``links`` rows that extend ``representative_links`` to all members.

        Members inherit their representative's links, and link to each other if their similarity reaches ``threshold``.
        """
        external_links = representative_links.groupBy(col("doc_id").alias("first")).agg(
            F.sum("links").alias("outward")
        )
        members = lookup_join(
            self._members, self._kinds.join(external_links, "first"), ["kind"], "inner"
        )
        internal_count = when(
            col("mutual") >= threshold, col("total") - col("copies")
        ).otherwise(0)
        link_count = internal_count + when(
            col("doc_id") != col("first"), col("outward")
        ).otherwise(0)
        return members.filter(link_count > 0).select(
            "doc_id", col("first").alias("least"), link_count.alias("links")
        )


def _with_twin_group(texts: DataFrame) -> DataFrame:
    """Compute each text's twin group key (``kind``) and the pairwise similarity within that group (``mutual``)."""
    edits = texts.select("root", "doc_id", explode("edits").alias("edit"))
    edit_counts = edits.groupBy("root", "edit").agg(
        count("*").alias("holders"), F.min("doc_id").alias("doc_id")
    )
    private_by_doc = (
        edit_counts.filter(col("holders") == 1)
        .groupBy("doc_id")
        .agg(collect_list("edit").alias("private"))
    )
    private_edits = coalesce("private", array())
    size = col("n_shingles")
    signature = struct(
        "root",
        size,
        F.size(private_edits).alias("private"),
        array_except("edits", private_edits).alias("shared"),
    )
    return texts.join(private_by_doc, "doc_id", "left").select(
        "doc_id",
        "copies",
        unhex(sha2(to_json(signature), 256)).alias("kind"),
        ((size - F.size(private_edits)) / (size + F.size(private_edits))).alias(
            "mutual"
        ),
    )
