"""Connected components: in memory for bounded graphs, and distributed for graphs of any size."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from tremorlake.operators.joins import lookup_join
from tremorlake.sources.storage import materialize


def union_components(roots: np.ndarray, src: np.ndarray, dst: np.ndarray) -> None:
    """Add edges to a union-find forest in place. `roots` maps nodes to their component minimum."""
    while (disjoint := roots[src] != roots[dst]).any():
        src = roots[src[disjoint]]
        dst = roots[dst[disjoint]]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while ((grandparents := roots[roots]) != roots).any():
            roots[:] = grandparents


def find_component_roots(edges: DataFrame) -> DataFrame:
    """Return each non-root `node` with the smallest node of its component as `root`.

    Each edge points from a `node` to a smaller `target`. In each iteration, a node takes its
    smallest target as its parent, then points itself and its other targets at its grandparent (or
    parent, if it has none), until every component is a star. This pointer jumping halves path
    lengths and never increases the edge count. Each iteration is materialized to shared storage.
    """
    edges = materialize(edges.select("node", "target").distinct())
    while True:
        parents = materialize(
            edges.groupBy("node").agg(
                F.min("target").alias("root"), count("*").alias("targets")
            )
        )
        grandparents = parents.selectExpr("node AS root", "root AS above")
        ancestors = lookup_join(parents, grandparents, ["root"], "left")
        if ancestors.filter("targets > 1 OR above IS NOT NULL").isEmpty():
            return parents.select("node", "root")
        updated_edges = lookup_join(edges, materialize(ancestors), ["node"]).selectExpr(
            "if(target = root, node, target) AS node", "coalesce(above, root) AS target"
        )
        edges = materialize(updated_edges.distinct())
