"""Graph traversal over keys, with an iteration count logarithmic in the path length.

Each iteration is checkpointed to the shared folder, which truncates the lineage and survives
executor loss. Only the latest checkpoint is kept.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.joins import join_lookup
from tallyhouse.workspace import materialize, release


def follow_links(links: DataFrame) -> DataFrame:
    """Resolve each ``node`` to its terminal node, given links with one ``target`` per node.

    Returns each node with its final ``target`` and the number of ``hops``, both null if the path
    enters a cycle. Each iteration doubles the distance covered (pointer jumping). While acyclic
    paths remain, every iteration resolves at least one, so no progress means only cycles are left.
    """
    paths = materialize(
        links.selectExpr("node", "target", "1L AS hops", "false AS ended"), "paths"
    )
    prev_unresolved = None
    n_unresolved = paths.count()
    while n_unresolved not in (0, prev_unresolved):
        next_hops = paths.selectExpr(
            "node AS target", "struct(target, hops, ended) AS onward"
        )
        extended = (
            paths.filter("NOT ended")
            .join(next_hops, "target", "left")
            .selectExpr(
                "node",
                "coalesce(onward.target, target) AS target",
                "hops + coalesce(onward.hops, 0) AS hops",
                "coalesce(onward.ended, true) AS ended",
            )
        )
        paths = _checkpoint_iteration(
            paths, extended.union(paths.filter("ended")).hint("rebalance")
        )
        prev_unresolved = n_unresolved
        n_unresolved = paths.filter("NOT ended").count()
    return paths.selectExpr(
        "node", "if(ended, target, NULL) AS target", "if(ended, hops, NULL) AS hops"
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each ``node`` with its ``root``, the smallest node in its connected component.

    ``edges`` has two node columns. Roots, including isolated nodes, are omitted from the result.
    This is the alternating algorithm of Kiveris et al., "Connected Components in MapReduce and
    Beyond" (2014). Neighbours are reduced by aggregation and never collected into a list,
    so there is no limit on a node's degree.
    """
    endpoints = edges.columns
    oriented = edges.select(
        F.greatest(*endpoints).alias("node"), F.least(*endpoints).alias("root")
    )
    links = materialize(oriented.filter("node <> root").distinct(), "links")
    while not _has_converged(links):
        links = _checkpoint_iteration(links, _small_star(_large_star(links)).distinct())
    return links


def _checkpoint_iteration(previous_checkpoint: DataFrame, df: DataFrame) -> DataFrame:
    checkpoint = materialize(df, "pass")
    release(previous_checkpoint)
    return checkpoint


def _min_neighbours(links: DataFrame) -> DataFrame:
    return links.groupBy("node").agg(F.min("root").alias("lowest"))


def _large_star(links: DataFrame) -> DataFrame:
    """Replace the smaller endpoint of each link with that endpoint's minimum neighbour."""
    parents = _min_neighbours(links).withColumnRenamed("node", "root")
    return join_lookup(links, parents, "root").select(
        "node", F.coalesce("lowest", "root").alias("root")
    )


def _small_star(links: DataFrame) -> DataFrame:
    """Link each node and all its smaller neighbours to its minimum neighbour."""
    return join_lookup(links, _min_neighbours(links), "node").selectExpr(
        "if(root = lowest, node, root) AS node", "lowest AS root"
    )


def _has_converged(links: DataFrame) -> bool:
    """Check that every node with a smaller neighbour has degree one."""
    endpoints = links.selectExpr(
        "stack(2, node, true, root, false) AS (node, is_upper)"
    )
    degrees = endpoints.groupBy("node").agg(
        F.count("*").alias("degree"), F.max("is_upper").alias("up")
    )
    return degrees.filter("up AND degree > 1").isEmpty()
