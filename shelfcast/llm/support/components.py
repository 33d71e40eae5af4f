"""Distributed connected components over an edge list."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, expr, pmod, xxhash64

from shelfcast.llm.support.arrays import run_starts
from shelfcast.llm.support.corpus import count_partitions
from shelfcast.operators.partitioning import salted_left_join
from shelfcast.storage.workspace import stored


def connected_components(
    links: DataFrame, folder: str | None = None, links_per_task: int = 1_000_000
) -> DataFrame:
    """Label the nodes of the edge list ``links(a, b)`` with the smallest node in their connected component.

    Returns ``(node, component)`` for non-root nodes only; any omitted node is its own label. A node is an integer
    or a struct of integers. Intermediate tables are written to ``folder``, and the result reads from them.

    Edges point from a node to a smaller parent. Each iteration partitions edges by node, contracts each partition
    to stars, and applies pointer jumping. Edges are never grouped by parent, so large components do not cause
    skew, and the number of iterations is logarithmic in the component diameter.
    """
    pointers = links.select(col("a").alias("node"), col("b").alias("parent"))
    schema = pointers.schema.simpleString()
    forest = stored(pointers.mapInArrow(_contract_batches, schema), folder)
    n_links = forest.count()
    while n_links:
        by_node = forest.withColumn(
            "part", pmod(xxhash64("node"), count_partitions(n_links, links_per_task))
        )
        stars = stored(by_node.groupBy("part").applyInArrow(_contract, schema), folder)
        n_links, has_converged = _check_convergence(stars)
        if has_converged:
            return stars.withColumnRenamed("parent", "component")
        parents = stars.groupBy(col("node").alias("parent")).agg(
            F.min("parent").alias("grandparent")
        )
        with_grandparents = salted_left_join(stars, parents, "parent", "node")
        forest = with_grandparents.select(
            "node", coalesce("grandparent", "parent").alias("parent")
        )
    return forest.withColumnRenamed("parent", "component")


def _check_convergence(stars: DataFrame) -> tuple[int, bool]:
    """Return the edge count and whether every node has at most one parent and every parent is a root."""
    roles = stars.selectExpr(
        "stack(2, node, 1, 0, parent, 0, 1) AS (node, n_parents, is_parent)"
    )
    nodes = roles.groupBy("node").agg(
        F.sum("n_parents").alias("n_parents"), F.max("is_parent").alias("is_parent")
    )
    n_links, n_unresolved = nodes.agg(
        F.sum("n_parents"), count_if(expr("n_parents + is_parent > 1"))
    ).first()
    return n_links, n_unresolved == 0


def _contract_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield from _contract(pa.table(batch)).to_batches()


def _contract(links: pa.Table) -> pa.Table:
    """Set each node's parent to the smallest node in its connected component within ``links``."""
    nodes, endpoints = _factorize_nodes(
        pa.concat_arrays([links[side].combine_chunks() for side in ("node", "parent")])
    )
    endpoints = endpoints.reshape(2, -1)
    root = np.arange(len(nodes))
    while (is_unmerged := endpoints[0] != endpoints[1]).any():
        endpoints = endpoints[:, is_unmerged]
        np.minimum.at(root, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(root, next_root := root[root]):
            root = next_root
        endpoints = root[endpoints]
    has_parent = root != np.arange(len(nodes))
    return pa.table(
        {"node": nodes.filter(has_parent), "parent": nodes.take(root[has_parent])}
    )


def _factorize_nodes(nodes: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the sorted distinct nodes and the index of each input node among them."""
    fields = [
        field.to_numpy()
        for field in (nodes.flatten() if pa.types.is_struct(nodes.type) else [nodes])
    ]
    order = np.lexsort(fields[::-1])
    is_first = run_starts(*[field[order] for field in fields])
    inverse = np.empty_like(order)
    inverse[order] = np.cumsum(is_first) - 1
    return nodes.take(order[is_first]), inverse
