"""Connected components of a graph too large for one machine.

Edges are contracted where they lie: each task replaces its edges by a
forest, at most one edge per node. The forests are dealt by node and
contracted again until every node has one parent, and then every node is
moved up to its root by joins. No task or driver sees the whole graph.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casualty.sources.tables import materialize

FOREST = "node long, parent long"


def label_components(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Nodes of the edges (a[i], b[i]), and for each the smallest node it is connected to."""
    nodes, flat = np.unique(np.concatenate([a, b]), return_inverse=True)
    i, j = flat[: len(a)], flat[len(a) :]
    label = np.arange(len(nodes))
    while True:
        low = np.minimum(label[i], label[j])
        if np.array_equal(label[i], low) and np.array_equal(label[j], low):
            return nodes, nodes[label]
        np.minimum.at(label, label[i], low)
        np.minimum.at(label, label[j], low)
        while not np.array_equal(label, up := label[label]):
            label = up


class Forest:
    """Edges added bit by bit, kept as at most one edge per node."""

    def __init__(self, limit: int = 1_000_000) -> None:
        self.parts: list[tuple[np.ndarray, np.ndarray]] = []
        self.waiting, self.limit = 0, limit

    def add(self, a: np.ndarray, b: np.ndarray) -> None:
        if len(a):
            self.parts.append((a, b))
            self.waiting += len(a)
        if self.waiting > self.limit:
            self.edges()

    def edges(self) -> tuple[np.ndarray, np.ndarray]:
        """(node, smallest connected node), without the roots themselves."""
        if not self.parts:
            return np.empty(0, np.int64), np.empty(0, np.int64)
        nodes, roots = label_components(*(np.concatenate(side) for side in zip(*self.parts, strict=True)))
        below = nodes != roots
        self.parts, self.waiting = [(nodes[below], roots[below])], 0
        return self.parts[0]

    def batch(self) -> pa.RecordBatch:
        node, parent = self.edges()
        return pa.RecordBatch.from_arrays([pa.array(node, pa.int64()), pa.array(parent, pa.int64())], ["node", "parent"])


def _contract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    forest = Forest()
    for batch in batches:
        forest.add(batch.column(0).to_numpy(zero_copy_only=False), batch.column(1).to_numpy(zero_copy_only=False))
    yield forest.batch()


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, parent`` for every node but the roots: parent is the smallest node of its component.

    ``edges`` has two long columns without nulls. Nodes without edges, and
    the smallest node of each component, have no row. An empty input gives
    an empty result.
    """
    a, b = edges.columns
    forest = edges.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("parent")).where("node <> parent")
    while True:
        forest = materialize(forest.repartition("node").mapInArrow(_contract, FOREST), "components")
        rows, nodes = forest.agg(F.count("*"), F.count_distinct("node")).first()
        if rows == nodes:
            break
    while True:
        up = forest.select(F.col("node").alias("via"), F.col("parent").alias("above"))
        moved = forest.join(up, forest["parent"] == up["via"], "left")
        if not moved.where("via IS NOT NULL").limit(1).count():
            return forest
        forest = materialize(moved.select("node", F.coalesce("above", "parent").alias("parent")), "components")
