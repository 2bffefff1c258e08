"""Connected components of a graph with integer node ids."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    posexplode,
)

from nearpast.plans.lineage import Store
from nearpast.plans.lookups import lookup_join


def connected_components(pairs: DataFrame, store: Store) -> DataFrame:
    """Given edges `(a, b)`, map each non-root `node` to `root`, the smallest id in its component.

    Alternates large-star and small-star steps (Kiveris et al., 2014). Both use only min aggregates
    and joins, so even millions of neighbours of one node are never collected in a single task.
    """
    edges = pairs.select(
        greatest("a", "b").alias("node"), least("a", "b").alias("root")
    )
    edges = store(edges.where("node > root").distinct())
    while not _is_star_forest(edges):
        min_roots = edges.groupBy(col("node").alias("via")).agg(
            F.min("root").alias("lowest")
        )
        large_star = lookup_join(
            edges.withColumnRenamed("root", "via"), min_roots, ["via"]
        )
        large_star = large_star.select("node", coalesce("lowest", "via").alias("via"))
        min_roots = large_star.groupBy("node").agg(F.min("via").alias("root"))
        joined = lookup_join(large_star, min_roots, ["node"], "inner")
        edges = store(
            joined.selectExpr("if(via = root, node, via) AS node", "root").distinct()
        )
    return edges


def find_spanning_links(
    src: np.ndarray, dst: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Reduce a task's edges to one per non-root node, preserving the connected components."""
    nodes, endpoints = np.unique(np.concatenate([src, dst]), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    roots = np.arange(len(nodes))
    while (endpoints[0] != endpoints[1]).any():
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while (roots[roots] != roots).any():
            roots = roots[roots]
        endpoints = roots[endpoints]
    non_root = nodes != nodes[roots]
    return nodes[non_root], nodes[roots][non_root]


def _is_star_forest(edges: DataFrame) -> bool:
    endpoints = edges.select(posexplode(array("node", "root")).alias("side", "id"))
    degrees = endpoints.groupBy("id").agg(
        F.min("side").alias("side"), count("*").alias("uses")
    )
    return degrees.where("side = 0 AND uses > 1").isEmpty()
