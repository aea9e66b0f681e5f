"""Connected components by randomised contraction.

Each task finds the local components of its edges and labels each with the node that has the lowest
random key. A node in several local components links their labels, and those links form the next,
smaller graph. The graph shrinks by a constant factor in expectation, so the number of iterations is
logarithmic in the number of nodes, regardless of diameter. Based on Boegeholz, Brand and Todor,
"In-database connected component analysis" (2020).
"""

from __future__ import annotations

import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    first,
    lit,
    row_number,
    stack,
    xxhash64,
)

from spokeline.operators.chunks import map_chunks
from spokeline.operators.lookup import lookup
from spokeline.storage import checkpoint_with_totals

# Pickle this module by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def symmetrize_edges(edges: DataFrame) -> DataFrame:
    """Return each ``src``, ``dst`` edge in both directions, preserving its other columns."""
    other_cols = [name for name in edges.columns if name not in ("src", "dst")]
    return edges.select(
        stack(lit(2), "src", "dst", "dst", "src").alias("src", "dst"), *other_cols
    )


def index_nodes(edges: pa.Table) -> tuple[pa.Array, np.ndarray]:
    """Dictionary-encode a chunk of edges into distinct nodes and ``src`` and ``dst`` indices."""
    endpoints = pa.chunked_array(edges["src"].chunks + edges["dst"].chunks)
    encoded = endpoints.dictionary_encode().combine_chunks()
    return encoded.dictionary, encoded.indices.to_numpy().reshape(2, -1)


def find_component_roots(
    num_nodes: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Return, for each node index, the lowest index in its connected component."""
    # Union-find: attach each tree to its lowest neighbour until no edge connects two trees.
    root = np.arange(num_nodes)
    while (is_cross_edge := src != dst).any():
        src, dst = src[is_cross_edge], dst[is_cross_edge]
        np.minimum.at(root, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(root, compressed := root[root]):
            root = compressed
        src, dst = root[src], root[dst]
    return root


def connected_components(edges: DataFrame, edges_at_once: int = 1_000_000) -> DataFrame:
    """Return the ``component`` of each ``node`` of the undirected edges ``src``, ``dst``.

    A component is labelled with an arbitrary member. Node ids must be non-null strings or numbers.
    """
    contractions = []
    is_link = col("piece") != col("component")
    while True:
        local_components, totals = checkpoint_with_totals(
            _pieces(edges, len(contractions), edges_at_once), links=count_if(is_link)
        )
        contractions.append(
            local_components.where(col("place") == 1).select("node", "component")
        )
        if not totals.links:
            break
        edges = (
            local_components.where(is_link)
            .select("piece", "component")
            .toDF("src", "dst")
            .distinct()
        )

    components = contractions.pop()
    for finer_level in reversed(contractions):
        joined = lookup(
            finer_level, components.toDF("component", "merged"), ["component"], "left"
        )
        components = joined.select(
            "node", coalesce("merged", "component").alias("component")
        )
    return components


def _pieces(edges: DataFrame, seed: int, edges_at_once: int) -> DataFrame:
    """Return a row per node and local component (``piece``); the lowest is its ``component``."""
    node_type = edges.schema["src"].dataType.simpleString()
    # Rebalancing co-locates each node's edges, but splits skewed partitions.
    arcs = symmetrize_edges(edges.select("src", "dst")).hint("rebalance", "src")
    keys = {
        f"{endpoint}_key": xxhash64(endpoint, lit(seed)) for endpoint in ("src", "dst")
    }
    keyed_arcs = arcs.sortWithinPartitions("src").withColumns(keys)
    local_components = map_chunks(
        keyed_arcs,
        _find_local_components,
        f"node {node_type}, piece {node_type}",
        edges_at_once,
    )
    node_window = Window.partitionBy("node").orderBy("piece")
    return local_components.withColumns(
        {
            "component": first("piece").over(node_window),
            "place": row_number().over(node_window),
        }
    )


def _find_local_components(arcs: pa.Table) -> pa.Table:
    nodes, endpoints = index_nodes(arcs)
    keys = np.empty(len(nodes), np.int64)
    keys[endpoints] = [arcs["src_key"].to_numpy(), arcs["dst_key"].to_numpy()]

    key_order = np.argsort(keys)
    root = find_component_roots(len(keys), *np.argsort(key_order)[endpoints])
    nodes = nodes.take(key_order)
    return pa.table({"node": nodes, "piece": nodes.take(root)})
