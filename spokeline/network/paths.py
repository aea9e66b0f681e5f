"""Multi-source shortest paths using a block-wise Bellman-Ford algorithm.

In each iteration, every task relaxes its own edges to convergence, starting from the newly improved
nodes, and Spark then keeps the best candidate path per node. Nearby stations tend to have similar
ids, so edges are range-partitioned by id, and a long path takes one iteration per partition rather
than one per hop.
"""

from __future__ import annotations

import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count_if, lit, struct

from spokeline.operators.chunks import map_chunks
from spokeline.operators.components import index_nodes
from spokeline.operators.lookup import lookup, materialize
from spokeline.storage import checkpoint

# Pickle this module by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Costs are added as uint64, where the sum of two can't overflow, then capped at this value.
MAX_COST = 2**63 - 1
_UNREACHED = 2**64 - 1


def shortest_paths(
    edges: DataFrame, origins: DataFrame, edges_at_once: int = 1_000_000
) -> DataFrame:
    """Return each reachable ``node`` with its minimum ``cost``, breaking ties by fewest ``hops``.

    ``edges`` has columns ``src``, ``dst`` and a positive integer ``weight``. The search starts at
    ``origins`` and runs to convergence, so it finds paths of any length. Costs are capped at
    ``MAX_COST``.
    """
    sorted_edges = checkpoint(edges.orderBy("src"))
    schema = (
        f"node {edges.schema['src'].dataType.simpleString()}, cost bigint, hops int"
    )
    best_paths = origins.selectExpr("node", "0L AS cost", "0 AS hops", "true AS is_new")
    while (
        reached := materialize(best_paths, improved=count_if("is_new"))
    ).totals.improved:
        src_paths = reached.select("cost", "hops", "is_new", src="node")
        edges_with_paths = lookup(sorted_edges, src_paths, ["src"], "left")
        candidate_paths = map_chunks(
            edges_with_paths, _relax_edges, schema, edges_at_once
        )
        # False sorts first, so a candidate that ties with the known path doesn't count as new.
        known_paths = reached.rows.withColumn("is_new", lit(False))
        best_paths = (
            known_paths.unionByName(candidate_paths.withColumn("is_new", lit(True)))
            .groupBy("node")
            .agg(F.min(struct("cost", "hops", "is_new")).alias("path"))
            .select("node", "path.*")
        )
    return reached.rows.drop("is_new")


def _relax_edges(edges: pa.Table) -> pa.Table:
    """Relax edges annotated with the best known path to ``src`` and return the improved paths."""
    nodes, (src, dst) = index_nodes(edges)
    weight = edges["weight"].to_numpy().astype(np.uint64)
    cost = np.full(len(nodes), _UNREACHED, np.uint64)
    hops = np.zeros(len(nodes), np.int32)
    cost[src] = edges["cost"].cast(pa.uint64()).fill_null(_UNREACHED).to_numpy()
    hops[src] = edges["hops"].fill_null(0).to_numpy()

    improved = np.zeros(len(nodes), bool)
    active_edges = np.flatnonzero(edges["is_new"].fill_null(False).to_numpy())
    while len(active_edges):
        targets = dst[active_edges]
        new_hops = hops[src[active_edges]] + 1
        new_cost = np.minimum(cost[src[active_edges]] + weight[active_edges], MAX_COST)
        order = np.lexsort((new_hops, new_cost))
        targets, first_indices = np.unique(targets[order], return_index=True)
        new_cost = new_cost[order[first_indices]]
        new_hops = new_hops[order[first_indices]]
        is_better = (new_cost < cost[targets]) | (
            (new_cost == cost[targets]) & (new_hops < hops[targets])
        )
        targets = targets[is_better]
        cost[targets], hops[targets], improved[targets] = (
            new_cost[is_better],
            new_hops[is_better],
            True,
        )
        active_edges = np.flatnonzero(np.isin(src, targets))
    return pa.table({"node": nodes, "cost": cost.view(np.int64), "hops": hops}).filter(
        improved
    )
