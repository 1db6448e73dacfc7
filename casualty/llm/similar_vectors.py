"""Near duplicates among embeddings: every vector searches the small-world graph of every shard of its label.

A search is trusted only as far as it is audited: a sample of each block, and
slightly changed members of the shard, which surely have links there, are
compared with the whole shard, and while links are missing the beams widen.
Vectors whose whole beam is linked have more links than it can hold and are
compared with the whole shard, in blocks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casualty.llm.components import Forest, connected_components
from casualty.llm.hnsw import Graph
from casualty.llm.vectors import SHARD, comparable, matrix, per_group, shard_count
from casualty.sources.tables import materialize

#: Products of a block of queries with a whole shard that are held at once.
PRODUCTS = 1 << 22
LINKS = "node long, parent long, links long"


def _unit(vectors: np.ndarray) -> np.ndarray:
    scaled = vectors / np.abs(vectors).max(1, keepdims=True)
    return scaled / np.sqrt(np.einsum("ij,ij->i", scaled, scaled))[:, None]


def _shard(group: pa.Table) -> dict:
    vectors = _unit(matrix(group.column("vector").combine_chunks()))
    return {
        "graph": Graph(vectors).dumps(),
        "ids": group.column("first").to_numpy().tobytes(),
        "copies": group.column("copies").to_numpy().tobytes(),
        "units": vectors.tobytes(),
    }


def probe_recall(graph: Graph, units: np.ndarray, least: float, width: int, probes: int = 64) -> float:
    """Share of links that a beam finds for slightly changed members, of those whose links it can hold."""
    rng, some = np.random.default_rng(9), np.linspace(0, len(units) - 1, min(probes, len(units))).astype(int)
    noise = rng.normal(size=(len(some), units.shape[1])) * np.sqrt((1 - least) / units.shape[1])
    changed = _unit(units[some] + noise)
    links = (changed @ units.T >= least).sum(1)
    found = (graph.search(changed, width)[1] >= least - 1e-6).sum(1)
    held = links <= width
    return np.minimum(found, links)[held].sum() / max(1, links[held].sum()) if held.any() else 1.0


def find_links(
    graph: Graph, units: np.ndarray, queries: np.ndarray, least: float, widths: tuple[int, ...] = (16, 32, 64), audit: int = 64, recall: float = 0.99
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs (query, member of the shard) of cosine ``least`` or more, in batches."""

    def exact(own: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        step = max(1, PRODUCTS // len(units))
        for at in range(0, len(own), step):
            some = own[at : at + step]
            q, near = np.nonzero(queries[some] @ units.T >= least - 1e-9)
            yield some[q], near

    def verified(q: np.ndarray, near: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        close = np.einsum("ij,ij->i", queries[q], units[near]) >= least
        return q[close], near[close]

    sample = np.linspace(0, len(queries) - 1, min(audit, len(queries))).astype(int)
    true = sum(len(verified(*pairs)[0]) for pairs in exact(sample))
    left = np.arange(len(queries))
    for width in widths:
        if probe_recall(graph, units, least, width) < recall:
            continue
        found, product = graph.search(queries[left], width)
        full = (product[:, -1] >= least - 1e-6) & (found.shape[1] < len(units))
        q, slot = np.nonzero((product >= least - 1e-6) & (found >= 0))
        pairs = verified(left[q], found[q, slot])
        audited = np.isin(pairs[0], sample).sum() + sum(len(verified(*p)[0]) for p in exact(np.intersect1d(sample, left[full])))
        audited -= np.isin(pairs[0], np.intersect1d(sample, left[full])).sum()
        if audited >= recall * true:
            kept = ~np.isin(pairs[0], left[full])
            yield pairs[0][kept], pairs[1][kept]
            left = left[full]
            break
    for pairs in exact(left):
        yield verified(*pairs)


def link_vectors(embeddings: DataFrame, *, key: str = "vec_id", vector: str = "embedding", label: str = "label", least: float = 0.93, shard: int = SHARD) -> DataFrame:
    """Add ``n_links``, ``component_id`` and ``kept`` to every row.

    Rows of equal, non-null label link at a cosine of ``least`` or more.
    ``n_links`` counts the other rows a row links with, ``component_id`` is the
    smallest key reachable, and ``kept`` marks the row that bears it. Vectors
    that are null, zero or not finite, and rows without label, link with
    nothing; vectors of different lengths do not link. Identical vectors are
    searched once. Keys are unique; columns of the added names are replaced.
    """
    embeddings = embeddings.drop("n_links", "component_id", "kept")
    usable = comparable(embeddings, vector=vector).where(F.col(label).isNotNull() & F.col(key).isNotNull())
    usable = usable.select(F.col(key).alias("id"), F.col(vector).alias("vector"), F.struct(F.col(label), F.size(vector)).alias("kind"))
    hashed = usable.select("id", F.xxhash64("kind").alias("kind"), "vector")
    distinct = materialize(hashed.groupBy("kind", "vector").agg(F.min("id").alias("first"), F.count("*").alias("copies")), "distinct-vectors")
    shards = distinct.groupBy("kind").agg(shard_count(F.count("*"), shard).alias("shards"))
    dealt = distinct.join(shards, "kind").withColumn("shard", F.pmod(F.xxhash64("first"), F.col("shards")).cast("int"))
    graphs = materialize(
        per_group(dealt, ["kind", "shards", "shard"], _shard, "kind long, shards int, shard int, graph binary, ids binary, copies binary, units binary"),
        "label-graphs",
    )

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import pickle

        for batch in batches:
            for row in batch.to_pylist():
                ids, copies, own = (np.frombuffer(row[c], np.int64) for c in ("ids", "copies", "own_ids"))
                units, queries = (np.frombuffer(row[c]).reshape(n, -1) for c, n in (("units", len(ids)), ("own_units", len(own))))
                forest, links = Forest(), np.zeros(len(own), np.int64)
                for q, near in find_links(pickle.loads(row["graph"]), units, queries, least):
                    other = own[q] != ids[near]
                    q, near = q[other], near[other]
                    links += np.bincount(q, copies[near], len(own)).astype(np.int64)
                    forest.add(own[q], ids[near])
                node, parent = forest.edges()
                some = links > 0
                nothing = pa.nulls(int(some.sum()), pa.int64())
                yield pa.RecordBatch.from_arrays([pa.array(own[some]), nothing, pa.array(links[some])], ["node", "parent", "links"])
                yield pa.RecordBatch.from_arrays([pa.array(node), pa.array(parent), pa.array(np.zeros(len(node), np.int64))], ["node", "parent", "links"])

    every = F.explode(F.sequence(F.lit(0), F.col("shards") - 1))
    asking = graphs.select("kind", F.col("shard").alias("asker"), F.col("ids").alias("own_ids"), F.col("units").alias("own_units"), every.alias("shard"))
    asked = graphs.withColumn("asker", every)
    met = materialize(asking.join(asked, ["kind", "shard", "asker"]).select("graph", "ids", "copies", "units", "own_ids", "own_units").mapInArrow(meet, LINKS), "vector-links")
    roots = connected_components(met.where("parent IS NOT NULL").select("node", "parent"))
    linked = met.where("parent IS NULL").groupBy("node").agg(F.sum("links").alias("links"))
    groups = (
        distinct.join(linked, distinct["first"] == linked["node"], "left").drop("node")
        .join(roots, F.col("first") == roots["node"], "left")
        .select(F.col("kind").alias("k"), F.col("vector").alias("v"), (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("parent", "first").alias("component_id"))
        .where("n_links > 0")
    )
    kind = F.xxhash64(F.struct(F.col(label), F.size(vector)))
    own = embeddings.withColumn("link_kind", F.when(F.col(label).isNotNull() & F.col(key).isNotNull(), kind))
    rows = own.join(groups, (F.col("link_kind") == F.col("k")) & (F.col(vector) == F.col("v")), "left").drop("link_kind", "k", "v")
    return rows.withColumns({"n_links": F.coalesce("n_links", F.lit(0)).cast("long"), "component_id": F.coalesce("component_id", key)}).withColumn(
        "kept", F.coalesce(F.col(key) == F.col("component_id"), F.lit(True))
    )
