"""Distributed connected components using alternating star operations (Kiveris et al., 2014)."""

from collections.abc import Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, posexplode

from tradeloom.llm.documents import stage_table
from tradeloom.llm.tasks import map_batches
from tradeloom.operators.joins import lookup_join

_BATCHES_PER_GROUP = 50


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Given integer edges (``node``, ``other``), map each ``node`` to the smallest node in its ``component``.

    That root node has no row of its own. Each iteration is written to shared storage, so losing an executor costs at
    most one iteration. Tasks contract their edges before every shuffle, which also reduces skew from high-degree nodes.
    """
    edges = _contract_edges(input_edges.select("node", col("other").alias("component")))
    while True:
        edges = stage_table(_contract_edges(edges.repartition("node")), "components")
        if _is_star_forest(edges):
            return edges
        edges = _redirect_to_parents(
            edges, edges.groupBy("node").agg(F.min("component"))
        )


def add_edges(components: DataFrame, new_edges: DataFrame) -> DataFrame:
    """Incrementally update a ``connected_components`` result with ``new_edges``.

    Each existing component is treated as one node, so iteration cost depends on the new edges, not the graph size.
    """
    relabeled = (
        with_components(new_edges, components)
        .select("other", "component")
        .toDF("node", "other")
    )
    merges = connected_components(
        with_components(relabeled, components)
        .select("component", "other")
        .toDF("node", "other")
    )
    return _redirect_to_parents(components, merges).union(merges)


def with_components(df: DataFrame, components: DataFrame) -> DataFrame:
    """Add the ``component`` of each row's ``node``."""
    return lookup_join(df, components, ["node"]).withColumn(
        "component", coalesce("component", "node")
    )


def _redirect_to_parents(edges: DataFrame, parents: DataFrame) -> DataFrame:
    """Redirect each edge to its target's parent, if any. ``parents`` must have at most one row per node."""
    joined = lookup_join(edges, parents.toDF("component", "parent"), ["component"])
    return joined.select("node", coalesce("parent", "component").alias("component"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every source node has exactly one outgoing edge and no incoming edges."""
    endpoints = edges.select(
        posexplode(array("component", "node")).alias("points", "node")
    )
    node_status = endpoints.groupBy("node").agg(
        ((F.max("points") == 1) & (count("*") > 1)).alias("unsettled")
    )
    return node_status.filter("unsettled").count() == 0


def _contract_edges(edges: DataFrame) -> DataFrame:
    """Contract edges within each partition so that every node points to the smallest locally reachable node."""

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch_group in batched(batches, _BATCHES_PER_GROUP):
            table = pa.Table.from_batches(batch_group)
            nodes, endpoints = np.unique(
                [table["node"].to_numpy(), table["component"].to_numpy()],
                return_inverse=True,
            )
            roots = _find_roots(*endpoints.reshape(2, -1), len(nodes))
            is_child = roots != np.arange(len(nodes))
            yield pa.record_batch(
                {"node": nodes[is_child], "component": nodes[roots[is_child]]}
            )

    return map_batches(edges, contract_partition, "node long, component long")


def _find_roots(left: np.ndarray, right: np.ndarray, node_count: int) -> np.ndarray:
    roots = np.arange(node_count)
    while (left != right).any():
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots != roots[roots]).any():
            roots = roots[roots]
        left, right = roots[left], roots[right]
    return roots
