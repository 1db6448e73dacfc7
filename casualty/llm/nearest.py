"""Approximate nearest neighbours: a small-world graph per shard, and the shards' results merged.

How wide a search must be depends on the vectors: where they have little
structure, far more of them must be visited. Each shard therefore tries its
graph on some of its own members and widens the beam until they find enough.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from casualty.llm.hnsw import BLOCK, Graph
from casualty.llm.vectors import SHARD, comparable, matrix, shard_count
from casualty.sources.tables import materialize

FOUND = "query_id long, vec_id long, score double"


def audited_width(graph: Graph, vectors: np.ndarray, k: int, width: int, recall: float, probes: int = 128) -> int:
    """``width``, doubled until some of the vectors find that share of their ``k`` largest products, all counted."""
    some = vectors[np.linspace(0, len(vectors) - 1, min(probes, len(vectors))).astype(int)]
    k = min(k, len(vectors))
    least = np.concatenate([np.partition(some[at : at + 16] @ vectors.T, -k, axis=1)[:, -k] for at in range(0, len(some), 16)])
    # products are searched in single precision
    least -= 1e-6 * np.abs(least)
    while width < len(vectors) and np.minimum((graph.search(some, width)[1] >= least[:, None]).sum(1), k).mean() < recall * k:
        width *= 2
    return width


class Shard:
    """The members of one shard, indexed, and how wide its searches must be."""

    def __init__(self, members: pa.Table, k: int, width: int, recall: float) -> None:
        self.ids, self.exact = members.column("id").to_numpy(), matrix(members.column("vector").combine_chunks())
        self.graph = Graph(self.exact)
        self.width = audited_width(self.graph, self.exact, k, width, recall)

    def nearest(self, own: np.ndarray, vectors: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Query id, member id and exact product of the ``k`` nearest members found for each query but itself."""
        found, _ = self.graph.search(vectors, self.width)
        # one place of the beams at a time: all their vectors together take far more room than the shard
        score = np.column_stack([np.einsum("ij,ij->i", vectors, self.exact[near]) for near in found.T])
        q, slot = np.nonzero((found >= 0) & (self.ids[found] != own[:, None]))
        near, score = self.ids[found[q, slot]], score[q, slot]
        order = np.lexsort((near, -score, q))
        q, near, score = q[order], near[order], score[order]
        top = np.arange(len(q)) - np.searchsorted(q, q) < k
        return own[q[top]], near[top], score[top]


def nearest_vectors(
    embeddings: DataFrame,
    queries: Column,
    *,
    key: str = "vec_id",
    vector: str = "embedding",
    k: int = 20,
    width: int = 48,
    recall: float = 0.95,
    shard: int = SHARD,
) -> DataFrame:
    """``query_id, rank, vec_id, score``: for each row that ``queries`` selects, the ``k`` other rows with the largest inner product found.

    Ties go to the smaller id, and scores are exact for the given vectors.
    Vectors that are null, zero, not finite or without an id take no part, and
    those of different lengths are not compared. Of identical vectors only the ``k + 1``
    with the smallest ids can be among the nearest, so only they are indexed.
    ``width`` is the least beam of a search; each shard widens it until some of
    its members find the share ``recall`` of their nearest there.
    """
    usable = comparable(embeddings, vector=vector).where(F.col(key).isNotNull())
    usable = usable.select(F.col(key).alias("id"), F.col(vector).alias("vector"), queries.alias("asked"))
    lengths = sorted(r.n for r in usable.select(F.size("vector").alias("n")).distinct().collect()) or [0]
    found = [_nearest_of_length(usable.where(F.size("vector") == n), k, width, recall, shard) for n in lengths]
    return functools.reduce(DataFrame.unionAll, found)


def _nearest_of_length(usable: DataFrame, k: int, width: int, recall: float, shard: int) -> DataFrame:
    copies = Window.partitionBy("vector").orderBy("id")
    indexed = materialize(usable.withColumn("copy", F.row_number().over(copies)).where(F.col("copy") <= k + 1).select("id", "vector"), "vectors")
    shards = indexed.agg(shard_count(F.count("*"), shard)).first()[0]
    members = indexed.select(F.pmod(F.xxhash64("id"), F.lit(shards)).cast("int").alias("shard"), F.lit(False).alias("asks"), "id", "vector")
    queries = usable.where("asked").select(F.explode(F.sequence(F.lit(0), F.lit(shards - 1))).alias("shard"), F.lit(True).alias("asks"), "id", "vector")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Index the members, which come first, then answer the queries a block at a time."""
        members, index = [], None
        for batch in batches:
            first = batch.num_rows - (pc.sum(batch.column("asks")).as_py() or 0)
            if first:
                members.append(batch.slice(0, first))
            if first < batch.num_rows and members:
                index, members = Shard(pa.Table.from_batches(members), k, max(width, 2 * k), recall), []
            for at in range(first, batch.num_rows if index else 0, BLOCK):
                some = batch.slice(at, BLOCK)
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in index.nearest(some.column("id").to_numpy(), matrix(some.column("vector")), k)], ["query_id", "vec_id", "score"])

    # each partition is one shard with all queries
    found = members.unionAll(queries).repartitionById(shards, "shard").sortWithinPartitions("asks", "id").mapInArrow(search, FOUND)
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
