"""W3C PROV graphs for failure reports, and incident clustering across reports.

A report's graph runs from the pull request through the commit, preview and namespace to the evidence, and then to
the diagnoses that cite it. Each graph is built within its report's row to avoid a shuffle.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_intersect,
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    explode,
    get,
    inline,
    lit,
    reverse,
    size,
    struct,
    substring_index,
    transform,
    when,
    zip_with,
)

from shipshelf.failures.diagnoses import explode_diagnoses
from shipshelf.failures.levels import GRAPH_LEVEL, normalize_level
from shipshelf.functions.arrays import (
    flatten_arrays,
    last_element,
    or_empty,
    sorted_set,
)
from shipshelf.functions.conditions import translate
from shipshelf.operators.components import connected_components
from shipshelf.operators.joins import lookup_join
from shipshelf.previews.updates import preview_namespace

# The PROV class and child-to-parent PROV relation for each node kind.
PROV_CLASSES = {
    "pr": "entity",
    "commit": "entity",
    "preview": "activity",
    "namespace": "entity",
    "evidence": "entity",
    "diagnosis": "entity",
}
PROV_RELATIONS = {
    "commit": "wasDerivedFrom",
    "preview": "used",
    "namespace": "wasGeneratedBy",
    "evidence": "hadPrimarySource",
    "diagnosis": "wasDerivedFrom",
}


def build_nodes(reports: DataFrame) -> DataFrame:
    """Build the nodes of each report's graph, with their kind and PROV class."""
    evidence_nodes = transform(sorted_set(col("evidence.id")), _evidence_node)
    diagnosis_nodes = or_empty(
        transform("diagnoses.mode", lambda _, index: _diagnosis_node(index))
    )
    nodes = _with_graph(reports).select(
        "report_name",
        explode(concat("trunk", evidence_nodes, diagnosis_nodes)).alias("node"),
    )
    kind = _node_kind(col("node"))
    return nodes.withColumns(
        {"kind": kind, "prov_class": translate(kind, PROV_CLASSES)}
    )


def build_edges(reports: DataFrame) -> DataFrame:
    """Build the parent-to-child edges of each report's graph, ignoring citations of unknown evidence ids."""

    def make_edge(parent: Column, child: Column) -> Column:
        return struct(parent.alias("parent"), child.alias("child"))

    def build_citation_edges(cited_ids: Column, index: Column) -> Column:
        valid_ids = array_intersect("known", cited_ids)
        return transform(
            valid_ids,
            lambda id_: make_edge(_evidence_node(id_), _diagnosis_node(index)),
        )

    upstream_nodes = col("trunk")
    edges = concat(
        transform(
            F.slice(upstream_nodes, 2, size(upstream_nodes)),
            lambda node, index: make_edge(get(upstream_nodes, index), node),
        ),
        transform(
            "known",
            lambda id_: make_edge(last_element(upstream_nodes), _evidence_node(id_)),
        ),
        flatten_arrays(transform("diagnoses.evidence_refs", build_citation_edges)),
    )
    return (
        _with_graph(reports)
        .withColumn("known", sorted_set(col("evidence.id")))
        .select("report_name", inline(edges))
        .withColumn("relation", translate(_node_kind(col("child")), PROV_RELATIONS))
    )


def build_lineage(reports: DataFrame) -> DataFrame:
    """Return each diagnosis's ancestors with their hop counts: the cited evidence and all nodes upstream of it."""

    def make_ancestor(node: Column, hops: Column) -> Column:
        return struct(node.alias("ancestor"), hops.alias("hops"))

    diagnoses = explode_diagnoses(_with_graph(reports), "trunk").withColumn(
        "basis", array_intersect("cited", "known")
    )
    ancestors = concat(
        transform("basis", lambda id_: make_ancestor(_evidence_node(id_), lit(1))),
        transform(reverse("trunk"), lambda node, index: make_ancestor(node, index + 2)),
    )
    return diagnoses.select(
        "report_name", "position", inline(when(size("basis") > 0, ancestors))
    )


def cluster_incidents(reports: DataFrame) -> DataFrame:
    """Cluster reports into connected components linked by shared high-relevance evidence.

    Reports that share an item are linked to the one with the minimum name rather than pairwise, so a common item
    adds only one edge per report.
    """
    high_relevance_ids = zip_with(
        "evidence.id",
        "evidence.relevance",
        lambda id_, relevance: when(relevance == "high", id_),
    )
    report_evidence = reports.select(
        "name", explode(sorted_set(high_relevance_ids)).alias("evidence_id")
    )
    representatives = report_evidence.groupBy("evidence_id").agg(
        F.min("name").alias("first_holder")
    )
    components = connected_components(
        lookup_join(report_evidence, representatives, ["evidence_id"], "inner").select(
            "name", "first_holder"
        )
    )
    members = reports.join(components, col("name") == col("node"), "left").select(
        col("name").alias("report_name"),
        coalesce("root", "name").alias("cluster_name"),
        "preview",
        "detected_at",
    )
    clusters = members.groupBy("cluster_name").agg(
        count("*").alias("cluster_reports"),
        count_distinct("preview").alias("cluster_previews"),
        F.min("detected_at").alias("first_detected_at"),
    )
    return lookup_join(members, clusters, ["cluster_name"], "inner").select(
        "report_name", *clusters.columns
    )


def _with_graph(reports: DataFrame) -> DataFrame:
    """Keep reports whose level includes a graph and add ``trunk``, the node path from pull request to namespace."""
    preview = col("preview")
    ids_by_prefix = {
        "pr:": preview,
        "commit:": col("commit_sha"),
        "preview:": preview,
        "namespace:": preview_namespace(preview),
    }
    upstream_nodes = array_compact(
        array(
            *[concat(lit(prefix), column) for prefix, column in ids_by_prefix.items()]
        )
    )
    graph_reports = reports.filter(normalize_level(col("level")) == GRAPH_LEVEL)
    return graph_reports.withColumns(
        {"report_name": col("name"), "trunk": upstream_nodes}
    )


def _evidence_node(evidence_id: Column) -> Column:
    return concat(lit("evidence:"), evidence_id)


def _diagnosis_node(index: Column) -> Column:
    return concat(lit("diagnosis:"), (index + 1).cast("string"))


def _node_kind(node: Column) -> Column:
    return substring_index(node, ":", 1)
