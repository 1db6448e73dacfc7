"""Near duplicates by SimHash, found by meet-in-the-middle ball hashing.

Two fingerprints that differ in at most ``distance`` bits meet on a common
variant when each emits all variants within half of that distance. For odd
distances half a bit is left over: the fingerprint is cut into three blocks,
each left out in turn, and at least one of them takes a differing bit with it.
So every fingerprint emits the balls of its three remainders (132 variants for
distance 3), is shuffled on them, and the pairs that collide are verified.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casualty.llm.components import FOREST, Forest, connected_components
from casualty.sources.tables import materialize

HASH_SEED = 42
#: Shingles whose bits are counted at once.
CHUNK = 65_536


def simhash(text: str | None, words: int) -> int:
    """64-bit SimHash, as a signed integer, of the text's word shingles, repeats included.

    ASCII letters are lower-cased and words lie between ASCII white space. A
    bit is set if it is set in over half of the shingles' hashes. A text
    of fewer words is one shingle; one without words has fingerprint 0.
    """
    parts = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not parts:
        return 0
    line = b" ".join(parts)
    ends = np.cumsum([len(p) + 1 for p in parts]) - 1
    n = max(1, len(parts) - words + 1)
    starts = [0, *(ends[: n - 1] + 1).tolist()]
    stops = ends[min(words, len(parts)) - 1 :].tolist()
    seen = np.zeros(64, np.int64)
    digest = xxhash.xxh64_intdigest
    for at in range(0, n, CHUNK):
        hashes = np.array([digest(line[a:b], HASH_SEED) for a, b in zip(starts[at : at + CHUNK], stops[at : at + CHUNK])], "<u8")
        seen += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * seen > n, bitorder="little").view("<i8")[0])


def fingerprints(documents: DataFrame, *, text: str = "text", words: int = 3) -> DataFrame:
    """Add ``fingerprint`` (signed long) to each document; a column of that name is replaced."""

    @F.pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([simhash(t, words) for t in texts], dtype="int64")

    return documents.withColumn("fingerprint", of(F.col(text)))


def _signed(x: int) -> int:
    return x - 2**64 if x >= 2**63 else x


def variants(distance: int) -> tuple[list[int], list[list[int]]]:
    """Masks of what stays of a fingerprint, and the bit flips to apply to each remainder.

    An even distance keeps the whole fingerprint; an odd one leaves out one
    of three blocks at a time, which lowers the distance by at least one.
    """
    blocks = [range(0, 0)] if distance % 2 == 0 else [range(0, 21), range(21, 42), range(42, 64)]
    masks, flips = [], []
    for block in blocks:
        left = [b for b in range(64) if b not in block]
        masks.append(_signed(sum(1 << b for b in left)))
        flips.append([_signed(sum(1 << b for b in c)) for k in range(distance // 2 + 1) for c in combinations(left, k)])
    return masks, flips


def _meet(distance: int):
    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """From rows sorted by variant, a forest of the pairs that are close enough."""
        forest, key, own = Forest(), np.empty(0, np.int64), np.empty(0, np.int64)

        def compare(key: np.ndarray, own: np.ndarray) -> None:
            i, step = np.flatnonzero(key[1:] == key[:-1]), 1
            while len(i):
                # counted as unsigned: of a negative number the bits of its absolute value would count
                near = np.bitwise_count((own[i] ^ own[i + step]).view(np.uint64)) <= distance
                forest.add(own[i[near]], own[i[near] + step])
                step += 1
                i = i[i + step < len(key)]
                i = i[key[i] == key[i + step]]

        for batch in batches:
            key = np.concatenate([key, batch.column(0).to_numpy(zero_copy_only=False)])
            own = np.concatenate([own, batch.column(1).to_numpy(zero_copy_only=False)])
            if len(key) == 0:
                continue
            last = int(np.searchsorted(key, key[-1]))  # the last variant may go on in the next batch
            compare(key[:last], own[:last])
            key, own = key[last:], own[last:]
        compare(key, own)
        yield forest.batch()

    return link


def link_fingerprints(distinct: DataFrame, *, distance: int = 3) -> DataFrame:
    """``node, parent`` for distinct fingerprints (one long column) linked at ``distance`` bits or fewer.

    Of each component, all fingerprints but the smallest have a row.
    """
    (name,) = distinct.columns
    masks, flips = variants(distance)
    tags = [_signed(k * 0x9E3779B97F4A7C15 % 2**64 & ~m % 2**64) for k, m in enumerate(masks)]  # tells the blocks apart
    balls = [
        f"transform(array({', '.join(f'{x}L' if x > -(2**63) else 'shiftleft(1L, 63)' for x in flip)}), x -> ((`{name}` & {mask}L) | {tag}L) ^ x)"
        for mask, flip, tag in zip(masks, flips, tags, strict=True)
    ]
    emitted = distinct.select(F.explode(F.expr(f"flatten(array({', '.join(balls)}))")).alias("variant"), F.col(name))
    met = emitted.repartition("variant").sortWithinPartitions("variant").mapInArrow(_meet(distance), FOREST)
    return connected_components(met)


def near_duplicates(fingerprinted: DataFrame, *, key: str = "doc_id", distance: int = 3) -> DataFrame:
    """Add ``component_id``: the smallest ``key`` reachable over fingerprints at ``distance`` bits or fewer.

    ``fingerprinted`` has a ``fingerprint`` column and is read twice. Equal
    fingerprints are compared once, whatever their number. Null keys never
    become the smallest unless a component has no other. A column named
    component_id is replaced; an empty table stays empty.
    """
    distinct = materialize(fingerprinted.groupBy("fingerprint").agg(F.min(key).alias("first")), "fingerprints")
    links = link_fingerprints(distinct.select("fingerprint"), distance=distance)
    rooted = distinct.join(links, distinct["fingerprint"] == links["node"], "left").select(
        "fingerprint", "first", F.coalesce("parent", "fingerprint").alias("root")
    )
    smallest = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    known = rooted.join(smallest, "root").select(F.col("fingerprint").alias("of"), "component_id")
    return fingerprinted.drop("component_id").join(known, F.col("fingerprint") == F.col("of")).drop("of")
