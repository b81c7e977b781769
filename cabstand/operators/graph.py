"""Connected components and shortest paths over a table of edges from ``source`` to ``target``.

Each iteration is materialized to shared storage, which truncates the lineage and limits
recomputation after an executor failure to part of one iteration.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, least, lit, struct, xxhash64

from cabstand.functions.aggregates import row_count
from cabstand.sources.workspace import materialize, materialize_with_metrics


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Add ``component`` to ``nodes``: the representative ``node`` of each connected component.

    ``edges`` must include both directions. Each iteration merges every node into the node with the
    lowest hash among itself and its neighbours. This shrinks any graph by a constant factor, so even
    a long chain converges in a logarithmic number of iterations (randomised contraction).
    """
    components_df = nodes.withColumn("component", col("node"))
    for seed in count():
        non_loop_edges = edges.filter(col("source") != col("target"))
        edges, metrics = materialize_with_metrics(non_loop_edges, links=row_count())
        if not metrics["links"]:
            return components_df
        mapping_df = _merges(edges, seed)
        components_df = _remap_nodes(components_df, "component", mapping_df)
        edges = _remap_nodes(
            _remap_nodes(edges, "source", mapping_df), "target", mapping_df
        ).distinct()


def shortest_paths(origins: DataFrame, edges: DataFrame) -> DataFrame:
    """Find the minimum total ``cost``, then fewest ``hops``, per ``node`` reachable from ``origins``.

    Edge costs must be non-negative. Each iteration relaxes only the outgoing edges of nodes that
    improved in the previous one, until convergence (Bellman-Ford).
    """
    edges = materialize(edges.selectExpr("source AS node", "target", "cost AS step"))
    paths_df = origins.select(
        "node",
        lit(0).cast("bigint").alias("cost"),
        lit(0).alias("hops"),
        lit(True).alias("improved"),
    )
    while True:
        paths_df, metrics = materialize_with_metrics(
            paths_df, improved=count_if("improved")
        )
        if not metrics["improved"]:
            return paths_df.drop("improved")
        candidates_df = (
            paths_df.filter("improved")
            .join(edges, "node")
            .select(
                col("target").alias("node"),
                (col("cost") + col("step")).alias("cost"),
                (col("hops") + 1).alias("hops"),
                "improved",
            )
        )
        # False sorts before true, so a candidate that ties the current path is not an improvement.
        paths_df = (
            paths_df.withColumn("improved", lit(False))
            .unionByName(candidates_df)
            .groupBy("node")
            .agg(F.min(struct("cost", "hops", "improved")).alias("path"))
            .select("node", "path.*")
        )


def _merges(edges: DataFrame, seed: int) -> DataFrame:
    endpoints = [
        struct(
            xxhash64(lit(seed), endpoint).alias("priority"), col(endpoint).alias("node")
        )
        for endpoint in ("source", "target")
    ]
    grouped = edges.groupBy(col("source").alias("old"))
    return grouped.agg(F.min(least(*endpoints))["node"].alias("new"))


def _remap_nodes(df: DataFrame, column: str, mapping_df: DataFrame) -> DataFrame:
    joined_df = df.join(mapping_df.withColumnRenamed("old", column), column, "left")
    return joined_df.withColumn(column, coalesce("new", column)).drop("new")
