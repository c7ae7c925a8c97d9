"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyvane.llm.storage import discard, stored


def merged(n: int, alike: Callable[[int, np.ndarray], np.ndarray]) -> np.ndarray:
    """For each of `n` members, one member that stands for all those it is connected with.

    `alike(i, others)` says which of the others member i is linked to. Members that are connected
    already are not compared again, so a group of near copies takes one comparison per member.
    """
    label = np.arange(n)
    for i in range(n - 1):
        others = i + 1 + np.flatnonzero(label[i + 1 :] != label[i])
        if len(others):
            found = others[alike(i, others)]
            label[np.isin(label, label[found])] = label[i]
    return label


def star_links(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """As few links as connect the same vertices as the links between `a` and `b`: each to the smallest one around."""
    vertices, ends = np.unique(np.concatenate([a, b]), return_inverse=True)
    a, b = ends[: len(a)], ends[len(a) :]
    label = np.arange(len(vertices))
    while (label[a] != label[b]).any():
        np.minimum.at(label, np.maximum(label[a], label[b]), np.minimum(label[a], label[b]))
        while (label[label] != label).any():
            label = label[label]
    moved = label != np.arange(len(vertices))
    return vertices[moved], vertices[label[moved]]


def _star(edges: DataFrame, keep: str) -> DataFrame:
    """Link the neighbours of each vertex that `keep` selects to the smallest vertex around it."""
    smallest = edges.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    linked = edges.filter(keep).join(smallest, "u").select(F.col("v").alias("a"), F.col("m").alias("b"))
    if keep == "v < u":
        linked = linked.unionByName(smallest.select(F.col("u").alias("a"), F.col("m").alias("b")))
    return linked.filter("a <> b").distinct()


def _both_ways(edges: DataFrame) -> DataFrame:
    return edges.select(F.col("a").alias("u"), F.col("b").alias("v")).unionByName(
        edges.select(F.col("b").alias("u"), F.col("a").alias("v"))
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every vertex of the edges (a, b); component is its smallest vertex.

    Alternates large-star and small-star steps, which keep the number of edges from growing and
    end after a number of rounds that is logarithmic in the longest path. Each round is written
    to the shared folder, and the one before it is deleted. Edges from a vertex to itself and
    repeated edges are harmless; an edge with a null end is ignored. A vertex whose only edge is to
    itself is not returned.
    """
    edges = stored(edges.select("a", "b").filter("a <> b").distinct())
    before = None
    while True:
        stars = _star(_both_ways(edges), "v > u")
        downward = stars.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
        last, edges = edges, stored(_star(downward, "v < u"))
        discard(last)
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    )


def with_component_ids(members: DataFrame, links: DataFrame) -> DataFrame:
    """`members` (node, id, ...) with `component_id`: the smallest id among all nodes that links (a, b) connect."""
    linked = connected_components(links)
    ids = members.groupBy("node").agg(F.min("id").alias("first"))
    smallest = linked.join(ids, "node").groupBy("component").agg(F.min("first").alias("component_id"))
    groups = linked.join(smallest, "component").select("node", "component_id")
    by_node = ids.join(groups, "node", "left").select("node", F.coalesce("component_id", "first").alias("component_id"))
    return members.join(by_node, "node")
