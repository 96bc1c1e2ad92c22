"""Connected components of a graph that is too large for a single task or the Spark application's memory.

Nodes are hash-partitioned, and each task contracts the edges of one partition. Steps alternate as in small-star and
large-star (Kiveris et al., 2014): an edge is rewritten first by the partition of its larger endpoint, then by that of
its smaller one. Each node points to the smallest node of its component *in its own partition*, and only that local root
points to the global root, so even a component with a third of all nodes has no hot key (Park et al., 2016).
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from respframe.session import materialize_with_metrics

EDGES_PER_TASK = 250_000
_MAX_ROUNDS = 200


def union_sets(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Merge the sets of each `a[i]` and `b[i]` and return `roots`, the smallest member of each position's set."""
    while True:
        a, b = roots[a], roots[b]
        is_disjoint = a != b
        if not is_disjoint.any():
            return roots
        a, b = a[is_disjoint], b[is_disjoint]
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(compressed := roots[roots], roots):
            roots = compressed


def _contract_edges(edges: pa.Table) -> pa.Table:
    """Contract the edges owned by this partition. Other edges are only used to discover smaller nodes."""
    high, low, high_part, low_part, owned = (
        edges[name].to_numpy()
        for name in ("high", "low", "high_part", "low_part", "owned")
    )
    nodes, first_indices, endpoints = np.unique(
        np.concatenate([high, low]), return_index=True, return_inverse=True
    )
    endpoints = endpoints.reshape(2, -1)
    partitions = np.concatenate([high_part, low_part])[first_indices]
    roots = union_sets(np.arange(len(nodes)), *endpoints)
    _, local_roots, group_ids = np.unique(
        partitions * len(nodes) + roots, return_index=True, return_inverse=True
    )
    parents = np.where(
        local_roots[group_ids] == np.arange(len(nodes)), roots, local_roots[group_ids]
    )

    is_local = partitions == edges["part"][0].as_py()
    is_rewritten = np.zeros(len(nodes), bool)
    is_rewritten[endpoints[:, owned]] = True
    # If every cross-partition edge ends at the root seen by both partitions, all partitions agree on all roots.
    converged = bool((roots[endpoints[1]] == endpoints[1])[high_part != low_part].all())
    columns = {
        "high": nodes,
        "low": nodes[parents],
        "root": pa.array(nodes[roots], mask=~is_local),
    }
    return pa.table(columns | {"settled": np.full(len(nodes), converged)}).filter(
        is_local | is_rewritten
    )


def _step(
    edges: DataFrame, n_partitions: int, owner_column: str, target_partitions: Column
) -> DataFrame:
    partitioned = edges.where(F.col("high") != F.col("low")).select(
        "high",
        "low",
        *[
            F.pmod(F.xxhash64(endpoint), n_partitions).alias(f"{endpoint}_part")
            for endpoint in ("high", "low")
        ],
    )
    routed = partitioned.withColumn("part", target_partitions).withColumn(
        "owned", F.col("part") == F.col(owner_column)
    )
    return routed.groupBy("part").applyInArrow(
        _contract_edges, "high long, low long, root long, settled boolean"
    )


def connected_components(
    links: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Return (node, component_id) for each node of the two-column `links`; the id is the smallest reachable node.

    Duplicate edges count once. Self-loops and edges with a null endpoint are ignored, so their nodes may be absent.
    """
    valid_edges = links.toDF("a", "b").where(F.col("a") != F.col("b"))
    ordered = valid_edges.select(
        F.greatest("a", "b").cast("long").alias("high"),
        F.least("a", "b").cast("long").alias("low"),
    )
    edges, metrics = materialize_with_metrics(ordered, n_edges=F.count("*"))
    n_partitions = max(
        links.sparkSession.sparkContext.defaultParallelism,
        metrics["n_edges"] // edges_per_task + 1,
    )
    both_partitions = F.explode(F.array_distinct(F.array("high_part", "low_part")))
    for _ in range(_MAX_ROUNDS):
        small_star_edges = _step(edges, n_partitions, "high_part", F.col("high_part"))
        edges, metrics = materialize_with_metrics(
            _step(small_star_edges, n_partitions, "low_part", both_partitions),
            n_unsettled=F.count_if(~F.col("settled")),
        )
        if not metrics["n_unsettled"]:
            return edges.where(F.col("root").isNotNull()).selectExpr(
                "high AS node", "root AS component_id"
            )
    raise RuntimeError(f"components did not settle in {_MAX_ROUNDS} rounds")


def with_components(df: DataFrame, id_column: str, links: DataFrame) -> DataFrame:
    """Add `component_id`: the smallest id reachable from each row through `links`, including its own."""
    components = connected_components(links).withColumnRenamed("node", id_column)
    return df.join(components, id_column, "left").withColumn(
        "component_id", F.coalesce("component_id", id_column)
    )
