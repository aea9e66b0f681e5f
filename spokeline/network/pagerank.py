"""Weighted PageRank with a guaranteed relative error bound for every node."""

from __future__ import annotations

import math
from itertools import pairwise

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    expr,
    floor,
    lit,
    pmod,
    sequence,
    stack,
    xxhash64,
    zeroifnull,
)

from spokeline.operators.lookup import lookup, materialize, get_rows_per_task
from spokeline.storage import checkpoint_with_totals

# Successive estimates within a cycle. Each iteration adds a column; a checkpoint ends the cycle.
_ESTIMATE_COLUMNS = ("x0", "x1", "x2", "x3", "x4")


def pagerank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 5e-4
) -> DataFrame:
    """Return the ``score`` of each ``node`` of materialized edges ``src``, ``dst``, ``weight``.

    Teleportation is uniform, including from dangling nodes, so the scores are proportional to the
    solution of x = 1 + damping * inflow, and no iteration needs a global sum. Once an iteration
    changes no x by more than e, the relative error is at most e for each x and 2e for each score.

    Loosely connected regions converge slowly, so each cycle starts from an extrapolation of the
    previous one, which roughly halves the number of iterations. Extrapolation is disabled if it
    ever violates the convergence bound of plain power iteration.
    """
    deltas = [col(after) - col(before) for before, after in pairwise(_ESTIMATE_COLUMNS)]
    last_estimate = col(_ESTIMATE_COLUMNS[-1])
    metrics = {
        "total": F.sum(last_estimate),
        "first_change": F.sum(F.abs(deltas[0])),
        "last_change": zeroifnull(F.max(F.abs(deltas[-1]))),
        "products": array(
            *(F.sum(left * right) for left in deltas for right in deltas)
        ),
    }
    transitions = (
        _build_transitions(edges, damping).repartition("src", "salt").persist()
    )
    try:
        state = transitions.where("is_anchor").select(col("src").alias("node"), "salts")
        # This initial value gives the exact total for any subgraph that leaks no rank.
        initial, bound = lit(1 / (1 - damping)), math.inf
        while True:
            state = state.select("node", "salts", initial.alias(_ESTIMATE_COLUMNS[0]))
            for estimate_col in _ESTIMATE_COLUMNS[1:]:
                state = _run_iteration(transitions.drop("salts"), state, estimate_col)
            state, totals = checkpoint_with_totals(state, **metrics)
            if totals.last_change <= tolerance / 2:
                return state.select(
                    "node", (last_estimate / lit(totals.total)).alias("score")
                )
            bound = (
                damping * totals.first_change if totals.first_change <= bound else 0.0
            )
            weights = _compute_extrapolation_weights(totals.products)
            initial = (
                sum(col(x) * w for x, w in zip(_ESTIMATE_COLUMNS[1:], weights))
                if bound
                else last_estimate
            )
    finally:
        transitions.unpersist()


def _build_transitions(edges: DataFrame, damping: float) -> DataFrame:
    """Return each edge's damped transition probability, plus a zero-weight self-loop per node.

    The self-loops keep every node in the aggregation. To avoid skew, a high-degree node's edges
    are hashed into ``salts`` buckets, one for each task they need.
    """
    endpoints = stack(lit(2), "src", "weight", "dst", lit(None)).alias("src", "weight")
    num_salts = (
        floor(count("weight") / get_rows_per_task(edges.sparkSession)) + 1
    ).alias("salts")
    nodes = (
        edges.select(endpoints)
        .groupBy("src")
        .agg(F.sum("weight").alias("leaving"), num_salts)
    )
    nodes = materialize(nodes)
    probability = damping * col("weight") / col("leaving")
    salt = pmod(xxhash64("dst"), "salts")
    transitions = lookup(edges, nodes, ["src"]).select(
        "src", "dst", probability, lit(False), salt, "salts"
    )
    self_loops = nodes.rows.selectExpr("src", "src AS dst", "0D", "true", "0L", "salts")
    return transitions.union(self_loops).toDF(
        "src", "dst", "share", "is_anchor", "salt", "salts"
    )


def _run_iteration(
    transitions: DataFrame, state: DataFrame, estimate_col: str
) -> DataFrame:
    """Add the next estimate. Shuffles only one partial sum per node and task, not the edges."""
    previous_cols = state.columns[1:]
    exploded_salts = explode(sequence(lit(0), col("salts") - 1))
    sources = state.withColumnRenamed("node", "src").withColumn("salt", exploded_salts)
    joined = transitions.join(sources.hint("shuffle_hash"), ["src", "salt"])
    return joined.groupBy(col("dst").alias("node")).agg(
        *(
            expr(f"max(if(is_anchor, {name}, NULL)) AS {name}")
            for name in previous_cols
        ),
        expr(f"1 + sum(share * {previous_cols[-1]}) AS {estimate_col}"),
    )


def _compute_extrapolation_weights(inner_products: list[float]) -> list[float]:
    """Return weights that sum to 1 and minimize the residual (reduced rank extrapolation)."""
    num_steps = len(_ESTIMATE_COLUMNS) - 1
    gram = np.reshape(inner_products, (num_steps, num_steps))
    weights = np.linalg.solve(gram + 1e-12 * np.diag(np.diag(gram)), np.ones(num_steps))
    return (weights / weights.sum()).tolist()
