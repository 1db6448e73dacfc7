"""Whiten embeddings: project them on their principal components and scale each to variance one.

Vectors are turned into whole numbers, so that sums and products over any number
of rows are exact, however rows are dealt to tasks. The components come from the
exact characteristic polynomial of the scatter matrix, computed modulo many
primes in parallel. Repeated vectors count once, so that copies do not bend the
components towards themselves.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casualty.llm.spectrum import combine, eigenvectors, largest_roots, polynomial_modulo, primes_for
from casualty.llm.vectors import matrix
from casualty.sources.tables import new_run_folder

#: Whole-number steps within one unit of a vector's entries.
STEPS = 256
#: Matrix entries that a task reduces at once, over all its primes.
REDUCED_ENTRIES = 1 << 20
_LOW = (1 << 60) - 1


class Components(NamedTuple):
    """Principal components of all distinct vectors of one length."""

    n: int
    sums: list[int]
    vectors: np.ndarray
    roots: np.ndarray  # eigenvalues of n^2 times the covariance
    explained: list[float]


def exact_products(x: np.ndarray) -> np.ndarray:
    """Sums of all products of two columns, as Python integers."""
    most = int(np.abs(x.astype(float)).max(initial=1))
    if most * most * len(x) < 2**53:  # every sum is a whole number that a double holds
        values = x.astype(float)
        return (values.T @ values).astype(np.int64).astype(object)
    return x.astype(object).T @ x.astype(object)


def moments(vectors: DataFrame) -> dict[int, list[list[int]]]:
    """By vector length: sums of products of (1, vector) with itself, so their number and sums too."""

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for size, _, x in by_length(batch.column(0)):
                totals[size] = totals.get(size, 0) + exact_products(np.column_stack([np.ones(len(x), np.int64), x]))
        for size, total in totals.items():
            i, j = np.triu_indices(size + 1)
            values, wide = total[i, j].tolist(), pa.decimal128(38)
            parts = [pa.array([v >> 60 for v in values], wide), pa.array([v & _LOW for v in values], wide)]
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(i), size)), pa.array(i), pa.array(j), *parts], ["size", "i", "j", "high", "low"])

    parts = vectors.select("x").mapInArrow(summed, "size long, i long, j long, high decimal(38,0), low decimal(38,0)")
    found: dict[int, list[list[int]]] = {}
    # a row for each pair of dimensions
    for size, i, j, high, low in parts.groupBy("size", "i", "j").agg(F.sum("high"), F.sum("low")).collect():
        square = found.setdefault(size, [[0] * (size + 1) for _ in range(size + 1)])
        square[i][j] = square[j][i] = (int(high) << 60) + int(low)
    return found


def by_length(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Length, positions and values (a row each) of a column's vectors, for each length."""
    lengths = column.value_lengths().to_numpy(zero_copy_only=False)
    for size in np.unique(lengths[lengths > 0]):
        rows = np.flatnonzero(lengths == size)
        yield int(size), rows, column.take(pa.array(rows)).flatten().to_numpy().reshape(len(rows), -1)


def characteristic_polynomial(spark: SparkSession, square: list[list[int]]) -> list[int]:
    """Exact coefficients, constant term first; the primes are dealt to tasks."""
    primes = primes_for(square)
    together = max(1, REDUCED_ENTRIES // max(1, len(square) ** 2))

    def reduced(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), together):
                some = batch.column(0).slice(at, together).to_numpy()
                entries = np.array([[[v % p for v in row] for row in square] for p in some.tolist()], np.int64)
                rows = polynomial_modulo(entries, some)
                yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(rows.tolist(), pa.list_(pa.int64()))], ["prime", "remainders"])

    dealt = spark.createDataFrame([(p,) for p in primes], "prime long").repartition(-(-len(primes) // together))
    rows = dealt.mapInArrow(reduced, "prime long, remainders array<long>").collect()  # a row for each prime
    return combine([r.remainders for r in rows], [r.prime for r in rows])


def principal_components(spark: SparkSession, moment: list[list[int]], most: int) -> Components:
    """The components of positive variance, by falling eigenvalue and at most ``most``."""
    n, sums = moment[0][0], moment[0][1:]
    scatter = [[n * v - a * b for v, b in zip(row[1:], sums, strict=True)] for row, a in zip(moment[1:], sums, strict=True)]
    roots = largest_roots(characteristic_polynomial(spark, scatter), most)
    trace = sum(row[i] for i, row in enumerate(scatter))
    return Components(n, sums, eigenvectors(scatter, roots), np.array(roots, float), [float(r / trace) for r in roots])


def whiten(embeddings: DataFrame, *, vector: str = "embedding", components: int = 4) -> DataFrame:
    """Rows (component, n, deviation, whitened, explained, identity_error) for every vector and component.

    Entries count in whole steps of 1/256, rounded down, and at most 64 bits of them. ``n`` is the number of
    distinct vectors, ``deviation`` the squared distance from their mean in
    units of 1/n (null beyond 64 bits), ``explained`` the component's share of
    the variance, and ``identity_error`` how far the covariance of the distinct
    whitened vectors is from the identity. Rows whose vector is null or has a
    null or non-finite entry are dropped. Vectors of different lengths are
    whitened apart, each length by its own components; there are only as many
    as have a positive variance, so equal vectors alone give no rows. Columns
    of the embeddings stay, but for the vector and those named as added ones.
    """
    spark = embeddings.sparkSession
    added = ("component", "n", "deviation", "whitened", "explained", "identity_error", "x")
    kept = [c for c in embeddings.columns if c != vector and c.lower() not in added]
    usable = embeddings.where(f"`{vector}` IS NOT NULL AND NOT exists(`{vector}`, c -> c IS NULL OR isnan(c) OR abs(c) = double('infinity'))")
    rows = usable.select(*kept, F.expr(f"transform(`{vector}`, c -> floor({STEPS} * CAST(c AS DOUBLE)))").alias("x"))
    path = f"{new_run_folder(spark, 'distinct-vectors')}/data"
    rows.select("x").distinct().write.option("compression", "zstd").parquet(path)
    fitted = spark.read.schema("x array<long>").parquet(path)
    models = {size: principal_components(spark, moment, components) for size, moment in moments(fitted).items()}
    shared = spark.sparkContext.broadcast(models)

    @F.arrow_udf("struct<deviation: long, whitened: array<double>>")
    def projected(x: pa.Array) -> pa.Array:
        deviation, whitened = np.empty(len(x), object), np.empty(len(x), object)
        for size, at, values in by_length(x):
            model = shared.value[size]
            rough = model.n * values.astype(float) - np.array(model.sums, float)
            # products that overflow come out right again wherever the result fits
            exact = values * np.int64(model.n) - np.array([(s + 2**63) % 2**64 - 2**63 for s in model.sums], np.int64)
            fits = (rough**2).sum(1) < 2.0**63 * (1 - 1e-9)
            deviation[at] = np.where(fits, (exact * exact).sum(1).astype(object), None)
            centred = np.where(np.abs(rough) < 2.0**62, exact, rough)
            whitened[at] = list(centred @ (model.vectors / np.sqrt(model.roots)[:, None]).T)
        return pa.StructArray.from_arrays([pa.array(deviation, pa.int64()), pa.array(whitened, pa.list_(pa.float64()))], ["deviation", "whitened"])

    pairs = [(i, j) for i in range(components) for j in range(i, components)]
    entry = lambda i: F.get("w", F.lit(i))
    whole = fitted.select(F.size("x").alias("size"), projected("x")["whitened"].alias("w"))
    measured = whole.groupBy("size").agg(*(F.abs(F.covar_pop(entry(i), entry(j)) - int(i == j)).alias(f"e{i}_{j}") for i, j in pairs))
    errors = {r[0]: max((e for e in r[1:] if e is not None), default=0.0) for r in measured.collect()}  # a row for each length
    facts = [(size, m.n, m.explained, errors[size]) for size, m in models.items()]
    facts = spark.createDataFrame(facts, "size int, n long, explained array<double>, identity_error double")
    joined = rows.withColumn("p", projected("x")).join(F.broadcast(facts), F.size("x") == F.col("size"))
    listed = "transform(explained, (e, i) -> struct(i + 1 AS component, n, p.deviation AS deviation, get(p.whitened, i) AS whitened, e AS explained, identity_error))"
    return joined.select(*kept, F.expr(f"inline({listed})"))
