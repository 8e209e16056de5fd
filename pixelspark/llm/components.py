"""Distributed connected components for graphs too large for one machine."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    min_by,
    when,
    xxhash64,
)

from pixelspark.llm.joins import KeyCounts
from pixelspark.session import checkpoint_df


def merge_roots(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Run union-find in place within a task. On entry and exit, ``roots[node]`` is its component's smallest node."""
    while (roots_differ := roots[left] != roots[right]).any():
        left = roots[left[roots_differ]]
        right = roots[right[roots_differ]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots[:] = grandparents


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``(node, component)`` for undirected edges ``(node, other)``. A component's id is its smallest node.

    Each iteration contracts every node into the node with the lowest hash among itself and its neighbours, then drops
    self-loops. Dense clusters collapse within a few iterations, and because the hash order is random, chains shrink by
    a constant factor in each. Every iteration is checkpointed to the shared directory.
    """
    contractions: list[KeyCounts] = []
    edges = checkpoint_df(_deduplicate_edges(edges))
    while not edges.isEmpty():
        contractions.append(
            mapping := KeyCounts(_find_contraction_targets(edges), "node")
        )
        for _ in range(2):
            edges = (
                mapping.join(edges, spread="other")
                .select("other", "to")
                .toDF("node", "other")
            )
        edges = checkpoint_df(_deduplicate_edges(edges))
    if not contractions:
        return edges.toDF("node", "component")

    roots = contractions.pop().table.select("node", "to").toDF("node", "end")
    for mapping in reversed(contractions):
        resolved = mapping.join(
            mapping.table.select("node", "to").toDF("start", "node"),
            "start",
            "left",
            side=roots,
        )
        roots = resolved.select("start", coalesce("end", "node")).toDF("node", "end")
    roots = checkpoint_df(roots)
    component_ids = roots.groupBy("end").agg(
        F.min("node").alias("component"), count("*").alias("n_rows")
    )
    return (
        KeyCounts(component_ids, "end")
        .join(roots, spread="node")
        .select("node", "component")
    )


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    endpoints = least("node", "other").alias("node"), greatest("node", "other").alias(
        "other"
    )
    return edges.filter(col("node") != col("other")).select(*endpoints).distinct()


def _find_contraction_targets(edges: DataFrame) -> DataFrame:
    target = when(xxhash64("node") < xxhash64("other"), col("node")).otherwise(
        col("other")
    )
    by_node = edges.select(
        explode(array("node", "other")).alias("node"), target.alias("first")
    ).groupBy("node")
    return by_node.agg(
        min_by("first", xxhash64("first")).alias("to"), count("*").alias("n_rows")
    )
