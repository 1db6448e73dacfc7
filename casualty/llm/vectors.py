"""Vectors as Spark rows: which can be compared, and how they are dealt to shards."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Vectors of the smallest table that is dealt to more than one shard.
SHARD = 8_192
#: How many times as many vectors the shards of large tables hold; each is indexed and searched within one task.
GROWTH = 8


def comparable(embeddings: DataFrame, *, vector: str = "embedding") -> DataFrame:
    """The rows whose vector is not null or zero and has no null or non-finite component."""
    return embeddings.where(
        f"`{vector}` IS NOT NULL AND exists(`{vector}`, x -> x <> 0) AND "
        f"NOT exists(`{vector}`, x -> x IS NULL OR isnan(x) OR abs(x) = double('infinity'))"
    )


def shard_count(vectors: Column, shard: int = SHARD) -> Column:
    """Shards for a number of vectors: their number and their size both grow with its square root, until they are full.

    A search visits every shard but only a small part of each, so fewer and larger shards save work.
    """
    return F.greatest(F.lit(1), F.ceil(F.sqrt(vectors / F.lit(shard))), F.ceil(vectors / F.lit(GROWTH * shard))).cast("int")


def matrix(column: pa.Array) -> np.ndarray:
    """Vectors of equal length as the rows of a matrix, in double precision."""
    flat = column.flatten().to_numpy(zero_copy_only=False)
    return flat.reshape(len(column), -1).astype(np.float64) if len(column) else np.empty((0, 0))


def per_group(rows: DataFrame, keys: list[str], pack: Callable[[pa.Table], dict], schema: str) -> DataFrame:
    """One row for each group of at most a shard's size: its keys and what ``pack`` makes of its rows."""

    def packed(group: pa.Table) -> pa.Table:
        made = {k: group.column(k).slice(0, 1).combine_chunks() for k in keys}
        return pa.table(made | {k: pa.array([v], pa.binary()) for k, v in pack(group).items()})

    return rows.groupBy(*keys).applyInArrow(packed, schema)
