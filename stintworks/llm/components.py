"""Find the connected components of a document graph using hooking and pointer jumping."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stintworks.llm.corpus import salted_join, materialize_and_free_shuffles


def find_connected_components(pairs: DataFrame) -> DataFrame:
    """Return ``doc_id`` and ``component_id`` for undirected edges given as two id columns.

    ``component_id`` is the smallest id in the component. That root document is not returned.

    In each iteration, a node takes the minimum of its smaller neighbours as its parent, reconnects
    the others to that parent, and jumps to its grandparent. Path lengths halve and the edge count
    never grows. Only nodes with a parent and another edge can affect their neighbours, so only
    those are looked up, using salted joins. The loop ends when no such nodes remain.
    """
    src, dst = (pairs[name] for name in pairs.columns)
    edges = pairs.filter(src != dst).select(F.greatest(src, dst), F.least(src, dst))
    while True:
        edges = materialize_and_free_shuffles(
            edges.toDF("node", "lower").distinct(), "edges"
        )
        unconverged = materialize_and_free_shuffles(
            _find_unconverged_nodes(edges), "unsettled"
        )
        if unconverged.isEmpty():
            return edges.toDF("doc_id", "component_id")
        joined = salted_join(edges, unconverged, ["node"], "left", by="lower")
        joined = salted_join(
            joined, unconverged.toDF("lower", "beyond"), ["lower"], "left", by="node"
        )
        is_non_parent_edge = F.col("lower") != F.col("parent")
        edges = joined.select(
            F.when(is_non_parent_edge, F.col("lower")).otherwise(F.col("node")),
            F.when(is_non_parent_edge, F.col("parent")).otherwise(
                F.coalesce("beyond", "lower")
            ),
        )


def _find_unconverged_nodes(edges: DataFrame) -> DataFrame:
    endpoints = edges.selectExpr("stack(2, node, lower, lower, NULL) AS (node, lower)")
    nodes = endpoints.groupBy("node").agg(
        F.min("lower").alias("parent"), F.count("*").alias("degree")
    )
    return nodes.filter(F.col("parent").isNotNull() & (F.col("degree") > 1)).drop(
        "degree"
    )
