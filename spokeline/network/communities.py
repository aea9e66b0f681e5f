"""Community detection using a synchronous Louvain method built from joins and aggregations.

In each iteration, all nodes pick their best neighbouring community in parallel (Blondel et al.,
2008; Lu, Halappanavar and Kalyanaraman, 2015). Individually good moves can conflict, so an
iteration is accepted only if it increases modularity, and a low gain halves the fraction of nodes
allowed to move. On convergence, each community is contracted into one node of a coarser graph.

Arcs are aggregated map-side, so a high-degree node's arcs are never gathered in a single task, and
the algorithm is independent of how they are partitioned.
"""

from __future__ import annotations

from dataclasses import replace
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    lit,
    pmod,
    stack,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from spokeline.operators.lookup import Measured, lookup, materialize
from spokeline.storage import checkpoint_with_totals

_RANDOM_RANGE = 1 << 30


def detect_communities(edges: DataFrame, min_gain: float = 1e-3) -> DataFrame:
    """Return the ``community`` of each ``node`` of undirected edges ``src``, ``dst``, ``weight``.

    Runs for as long as an iteration or a level can increase modularity by at least ``min_gain``.
    """
    weight = col("weight").cast("double")
    # Emit each edge in both directions, plus a zero-weight self-loop at each endpoint so that a
    # node's current community is always a candidate.
    forward = ("src", "dst", weight)
    reverse = ("dst", "src", weight)
    self_loops = ("src", "src", lit(0.0), "dst", "dst", lit(0.0))
    arcs = edges.select(
        stack(lit(4), *forward, *reverse, *self_loops).alias("src", "dst", "weight")
    )
    levels = []
    while True:
        arcs, totals = checkpoint_with_totals(
            arcs.groupBy("src", "dst").agg(F.sum("weight").alias("weight")),
            weight=F.sum("weight"),
        )
        assignments, gain = _optimize_modularity(arcs, totals.weight or 1.0, min_gain)
        levels.append(assignments)
        if gain < min_gain:
            break
        arcs = _relabel(_relabel(arcs, "src", assignments), "dst", assignments)

    result = levels[0].rows.select("node", "community")
    for coarser_level in levels[1:]:
        result = _relabel(result, "community", coarser_level)
    return result


def _relabel(df: DataFrame, column: str, assignments: Measured) -> DataFrame:
    """Replace the node ids in a column with their community ids."""
    joined = lookup(
        df, assignments.select(**{column: "node"}, label="community"), [column]
    )
    return joined.withColumn(column, col("label")).drop("label")


def _optimize_modularity(
    arcs: DataFrame, total_weight: float, min_gain: float
) -> tuple[Measured, float]:
    """Iterate from singleton communities to convergence; return assignments and modularity gain."""
    degrees = arcs.groupBy(col("src").alias("node")).agg(
        F.sum("weight").alias("degree")
    )
    best = initial = _evaluate_moves(
        arcs, materialize(degrees.withColumn("community", col("node"))), total_weight
    )
    move_fraction, iterations = 1.0, count()
    while move_fraction * best.totals.promise >= min_gain:
        is_sampled = (
            pmod(xxhash64("node", lit(next(iterations))), _RANDOM_RANGE)
            < move_fraction * _RANDOM_RANGE
        )
        new_community = when(is_sampled, col("target")).otherwise(col("community"))
        reassigned = replace(
            best, rows=best.rows.withColumn("community", new_community)
        )
        trial = _evaluate_moves(arcs, reassigned, total_weight)
        gain = trial.totals.modularity - best.totals.modularity
        best = trial if gain > min_gain / 1000 else best
        move_fraction /= 2 if gain < min_gain else 1
    return best, best.totals.modularity - initial.totals.modularity


def _evaluate_moves(
    arcs: DataFrame, assignments: Measured, total_weight: float
) -> Measured:
    """Find each node's best ``target`` community.

    The totals hold the current ``modularity`` and ``promise``, the summed gain of individual moves.
    """
    volumes = assignments.rows.groupBy(col("community").alias("option"))
    volumes = volumes.agg(F.sum("degree").alias("volume"))
    labelled_arcs = lookup(
        arcs, assignments.select(dst="node", option="community"), ["dst"]
    )
    community_links = labelled_arcs.groupBy(col("src").alias("node"), "option").agg(
        F.sum("weight").alias("weight"), expr("sum(if(src = dst, 0, weight)) AS pull")
    )
    candidates = lookup(
        community_links, assignments.select("node", "degree", "community"), ["node"]
    )
    candidates = lookup(candidates, volumes, ["option"])

    degree = col("degree")
    volume = col("volume")
    is_current = col("option") == col("community")
    volume_without_node = when(is_current, volume - degree).otherwise(volume)
    score = (
        2 * (col("pull") - degree * volume_without_node / total_weight) / total_weight
    )
    candidate = struct(score.alias("merit"), "volume", "option")
    modularity_term = (col("weight") - degree * volume / total_weight) / total_weight
    nodes = candidates.groupBy("node", "degree", "community").agg(
        F.max(candidate).alias("best"),
        F.max(when(is_current, candidate)).alias("own"),
        F.sum(when(is_current, modularity_term)).alias("share"),
    )
    # A singleton may only join a larger community (ties broken by id), or two could just swap.
    can_move = (
        "own.volume > degree OR (best.volume, best.option) > (own.volume, own.option)"
    )
    selected = expr(f"if(best.merit > own.merit AND ({can_move}), best, own)")
    gain = selected["merit"] - col("own.merit")
    return materialize(
        nodes.withColumns({"target": selected["option"], "gain": gain}).drop(
            "best", "own"
        ),
        modularity=zeroifnull(F.sum("share")),
        promise=zeroifnull(F.sum("gain")),
    )
