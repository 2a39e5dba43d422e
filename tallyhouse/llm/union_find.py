"""Connected components via per-partition union-find, without collecting all edges in one place."""

import math
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from tallyhouse.operators.graphs import connected_components
from tallyhouse.shipping import ship_package

EDGES_PER_TASK = 500_000


def find_component_roots(
    links: DataFrame, links_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Map each ``node`` to ``root``, the smallest node in its component. Roots get no row.

    ``links`` is a materialized edge list with two long columns. Each task uses union-find to reduce
    a bounded partition of edges to a spanning forest. The forests are then merged on shared nodes.
    """
    ship_package(links.sparkSession)
    partitioned = links.repartition(max(1, math.ceil(links.count() / links_per_task)))
    return connected_components(
        partitioned.mapInArrow(_build_spanning_forest, "node long, root long")
    )


def _build_spanning_forest(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    parents: dict[int, int] = {}

    def find(node: int) -> int:
        while (parent := parents.get(node, node)) != node:
            grandparent = parents.get(parent, parent)
            parents[node] = grandparent
            node = grandparent
        return node

    for batch in batches:
        for edge in zip(*(column.to_pylist() for column in batch.columns)):
            min_root, max_root = sorted(map(find, edge))
            if min_root != max_root:
                parents[max_root] = min_root
    nodes = list(parents)
    roots = [find(node) for node in nodes]
    yield pa.record_batch(
        {"node": pa.array(nodes, "int64"), "root": pa.array(roots, "int64")}
    )
