"""Compute connected components without collecting the graph to the driver."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termsieve.llm.joins import skew_aware_left_join
from termsieve.plans.scratch import materialize_to_parquet


def connected_components(raw_edges: DataFrame) -> DataFrame:
    """Given ``(one, other)`` edges, return ``(node, root)`` for every node except the smallest in each component.

    Each iteration hooks nodes to their smallest neighbour, halves the resulting paths and moves the
    other edges to the parents (after Liu and Tarjan, 2019), until only stars remain. Every iteration is materialized.
    """
    edges = _canonicalize_edges(raw_edges, F.col("one"), F.col("other"))
    while True:
        parents = materialize_to_parquet(_find_internal_nodes(edges))
        if parents.filter(F.col("parent") < F.col("node")).isEmpty():
            return edges.toDF("node", "root")
        for endpoint in ("high", "low"):
            edges = skew_aware_left_join(
                edges,
                parents.withColumnsRenamed(
                    {"node": endpoint, "parent": f"above_{endpoint}"}
                ),
                endpoint,
            )
        new_high = F.when(
            F.col("above_high") != F.col("low"), F.col("above_high")
        ).otherwise(F.col("high"))
        edges = _canonicalize_edges(edges, new_high, F.coalesce("above_low", "low"))


def _canonicalize_edges(raw_edges: DataFrame, src: Column, dst: Column) -> DataFrame:
    edges = raw_edges.filter(src != dst).select(
        F.greatest(src, dst).alias("high"), F.least(src, dst).alias("low")
    )
    return materialize_to_parquet(edges.distinct())


def _find_internal_nodes(edges: DataFrame) -> DataFrame:
    """Return each node of degree greater than 1 with its ``parent``: the minimum of itself and its neighbours."""
    endpoints = edges.select(F.explode(F.array("high", "low")).alias("node"), "low")
    nodes = endpoints.groupBy("node").agg(
        F.min("low").alias("parent"), F.count("*").alias("n_rows")
    )
    return nodes.filter(F.col("n_rows") > 1)
