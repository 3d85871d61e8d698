"""Distributed connected components for graphs too large for a single machine."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillmark.operators.joins import lookup_join
from tillmark.sources.scratch import coalesce_for_write, stage, stage_with_metrics

_EDGES_PER_TASK = 2**21


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each `node` to its `root`, the smallest node in its component. Roots are omitted.

    Edges are (`node`, `smaller`) with `smaller < node`. Each iteration makes a node's smallest
    neighbour its parent and rewires all edges to the parents, until every component is a star. This
    takes a logarithmic number of iterations (Liu and Tarjan, "Simple concurrent labeling algorithms
    for connected components", 2019). Adjacency lists are never built, so node degree is unlimited.
    """
    edges = coalesce_for_write(edges.select("node", "smaller"))
    edges, metrics = stage_with_metrics(edges, links=F.count("*"))
    parallelism = edges.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(parallelism, metrics["links"] // _EDGES_PER_TASK)
    changed = metrics["links"] > 0
    while changed:
        parents = stage(
            edges.groupBy("node")
            .agg(F.min("smaller").alias("parent"))
            .coalesce(num_partitions)
        )
        updated_edges = _shortcut_edges(edges, parents).coalesce(num_partitions)
        edges, metrics = stage_with_metrics(updated_edges, moved=F.count_if("moved"))
        changed = metrics["moved"] > 0
    return edges.select("node", F.col("smaller").alias("root"))


def _shortcut_edges(edges: DataFrame, parents: DataFrame) -> DataFrame:
    """Redirect parent edges to the grandparent and other edges to their endpoints' parents."""
    joined = lookup_join(edges, parents, "node", spread_by="smaller")
    joined = lookup_join(
        joined, parents.toDF("smaller", "above"), "smaller", spread_by="node"
    )
    src = F.expr("if(smaller = parent, node, parent)")
    dst = F.coalesce("above", "smaller")
    return (
        joined.filter(src != dst)
        .groupBy(F.greatest(src, dst).alias("node"), F.least(src, dst).alias("smaller"))
        .agg(F.bool_or(F.expr("smaller != parent OR above IS NOT NULL")).alias("moved"))
    )
