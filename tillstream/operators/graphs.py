"""Connected components, PageRank and absorption probabilities via iterative joins and aggregations."""

from itertools import count

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    greatest,
    inline,
    least,
    lit,
    struct,
    when,
    xxhash64,
)

from tillstream.operators.joins import lookup
from tillstream.sources.workspace import checkpoint_eagerly, materialize_to_parquet

_STEPS_PER_CYCLE = 8


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` in a ``(source, target)`` edge list with its ``component``.

    Self-loops are ignored. Each pass merges nodes into neighbours chosen by a reseeded hash and
    keeps only the edges between different groups. A star contracts in one pass and a chain shrinks
    by a constant factor, so the number of passes is logarithmic in the length of the longest chain.
    """
    merge_mappings = []
    for seed in count():
        edges = materialize_to_parquet(
            edges.filter(col("source") != col("target")).distinct()
        )
        if edges.isEmpty():
            break
        merge_mappings.append(checkpoint_eagerly(_merge_neighbours(edges, seed)))
        for endpoint in ("source", "target"):
            edges = lookup(
                edges, merge_mappings[-1].toDF(endpoint, f"{endpoint}_group"), endpoint
            )
        group_cols = ("source_group", "target_group")
        edges = edges.select(
            least(*group_cols).alias("source"), greatest(*group_cols).alias("target")
        )

    labels = edges.toDF("node", "component")
    for mapping in reversed(merge_mappings):
        relabelled = lookup(mapping, labels.toDF("group", "component"), "group")
        labels = relabelled.select(
            "node", coalesce("component", "group").alias("component")
        )
    return labels


def _merge_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    """Map each node to its lowest-hash neighbour, or to that neighbour's choice if it hashes lower."""
    symmetric_edges = edges.select(
        inline(
            array(
                struct(col("source").alias("node"), col("target").alias("neighbour")),
                struct(col("target").alias("node"), col("source").alias("neighbour")),
            )
        )
    )
    ranked_neighbour = struct(
        xxhash64("neighbour", lit(seed)).alias("rank"), "neighbour"
    )
    min_neighbours = symmetric_edges.groupBy("node").agg(
        F.min(ranked_neighbour).alias("choice")
    )
    two_hops = lookup(
        min_neighbours.withColumn("via", col("choice.neighbour")),
        min_neighbours.toDF("via", "onward"),
        "via",
    )
    return two_hops.select(
        "node", least("choice", "onward")["neighbour"].alias("group")
    )


def page_rank(
    nodes: DataFrame, edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-9
) -> DataFrame:
    """Compute the weighted PageRank ``score`` of each ``node`` within a relative ``tolerance``.

    ``edges`` has one row per ``source`` and ``target`` with a positive ``weight``. Dangling nodes
    teleport uniformly, which only rescales the solution, so the scores are computed without those
    transitions and then normalised to sum to 1.
    """
    out_weights = edges.groupBy("source").agg(F.sum("weight").alias("outgoing"))
    links = lookup(edges, out_weights, "source").select(
        "source", "target", (damping * col("weight") / col("outgoing")).alias("weight")
    )
    raw_scores = propagate(
        nodes.select("node", lit(1.0).alias("value")), links, tolerance
    )
    total_score = raw_scores.agg(F.sum("value")).scalar()
    return raw_scores.select("node", (col("value") / total_score).alias("score"))


def compute_absorption_probability(
    transitions: DataFrame, goal: str, tolerance: float = 1e-11
) -> DataFrame:
    """Compute the probability (``chance``) that a random walk from each ``node`` reaches ``goal``.

    ``transitions`` has one row per ``source`` and ``target`` with a ``weight``; a null target ends
    the walk. Self-loops only delay the outcome, so they are excluded from the equations.
    """
    edges = transitions.filter(
        ~col("target").eqNullSafe(col("source")) & (col("source") != goal)
    )
    out_weights = edges.groupBy("source").agg(F.sum("weight").alias("outgoing"))
    links = lookup(
        edges.filter(col("target").isNotNull()), out_weights, "source"
    ).select(
        col("target").alias("source"),
        col("source").alias("target"),
        (col("weight") / col("outgoing")).alias("weight"),
    )
    nodes = transitions.select(col("source").alias("node")).distinct()
    seeds = nodes.withColumn("value", (col("node") == goal).cast("double"))
    probability = least(greatest("value", lit(0.0)), lit(1.0))
    return propagate(seeds, links, tolerance).select(
        "node", probability.alias("chance")
    )


def propagate(seeds: DataFrame, links: DataFrame, tolerance: float) -> DataFrame:
    """Solve ``value[target] = seed[target] + sum(weight * value[source])`` for every node.

    Propagated values must decay over time, as in a damped or absorbing random walk. Residuals are
    pushed along the links until none exceeds ``tolerance``. Every few steps, reduced rank
    extrapolation combines the estimates so that their residuals nearly cancel, which takes far
    fewer steps than plain power iteration.
    """
    self_loops = seeds.select(col("node").alias("source"), col("node").alias("target"))
    # Null-weight self-loops carry each node's existing columns through the same join.
    links = materialize_to_parquet(
        links.unionByName(self_loops, allowMissingColumns=True)
    )
    state = seeds.select("node", lit(0.0).alias("value"), col("value").alias("left_0"))
    residual_cols = [f"left_{step}" for step in range(_STEPS_PER_CYCLE + 1)]
    while True:
        for step in range(_STEPS_PER_CYCLE):
            state = _propagate_residuals(
                state, links, residual_cols[: step + 1], residual_cols[step + 1]
            )
        state = materialize_to_parquet(state)
        state = _combine_estimates(
            state, residual_cols, _solve_mixing_weights(state, residual_cols)
        )
        if state.filter(F.abs("left_0") > tolerance).isEmpty():
            return state.select("node", (col("value") + col("left_0")).alias("value"))


def _propagate_residuals(
    state: DataFrame, links: DataFrame, residual_cols: list[str], output_col: str
) -> DataFrame:
    is_self_loop = col("weight").isNull()
    return (
        lookup(links, state.withColumnRenamed("node", "source"), "source", "inner")
        .groupBy(col("target").alias("node"))
        .agg(
            *(
                F.sum(when(is_self_loop, col(name))).alias(name)
                for name in ("value", *residual_cols)
            ),
            coalesce(F.sum(col("weight") * col(residual_cols[-1])), lit(0.0)).alias(
                output_col
            ),
        )
    )


def _solve_mixing_weights(state: DataFrame, residual_cols: list[str]) -> np.ndarray:
    """Return weights, summing to 1, that minimise the residual of the combined estimate.

    Only the residuals' small Gram matrix is collected to the driver. Unless the combination clearly
    improves on the last estimate, fall back to that estimate to preserve plain iteration's
    convergence.
    """
    size = len(residual_cols)
    upper_indices = np.triu_indices(size)
    dot_exprs = [
        f"coalesce(sum({residual_cols[i]} * {residual_cols[j]}), 0)"
        for i, j in zip(*upper_indices)
    ]
    gram = np.zeros((size, size))
    gram[upper_indices] = gram.T[upper_indices] = state.selectExpr(*dot_exprs).first()
    norms = np.sqrt(gram.diagonal())
    fallback_weights = np.eye(size)[-1]
    if not norms.all():
        return fallback_weights
    cosines = gram / np.outer(norms, norms) + 1e-14 * np.eye(size)
    weights = np.linalg.solve(cosines, 1 / norms) / norms
    weights /= weights.sum()
    return (
        weights
        if abs(weights @ gram @ weights) < gram[-1, -1] / 100
        else fallback_weights
    )


def _combine_estimates(
    state: DataFrame, residual_cols: list[str], weights: np.ndarray
) -> DataFrame:
    """Return the weighted combination of the estimates and its residual.

    Estimate j is ``value`` plus all residual columns before j; its own residual is column j.
    """
    tail_weights = np.append(np.cumsum(weights[::-1])[::-1][1:], 0.0)
    increment = sum(
        float(weight) * col(name) for weight, name in zip(tail_weights, residual_cols)
    )
    residual = sum(
        float(weight) * col(name) for weight, name in zip(weights, residual_cols)
    )
    return state.select(
        "node", (col("value") + increment).alias("value"), residual.alias("left_0")
    )
