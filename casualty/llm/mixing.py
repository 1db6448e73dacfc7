"""Mix sources to target weights by repeating whole documents.

Words are totalled per source, each source gets a target, and the ratio of
the two is its repetition rate. A document is emitted floor(rate) times, plus
one more copy decided by a hash-seeded coin whose probability is the rate's
fraction. Of a few seeds, each source takes the one that brings it nearest to
its target, so that a source with few or very uneven documents is met too.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casualty.sources.tables import materialize

#: Plans of at most so many sources are sent to every task; longer ones are joined by a shuffle.
BROADCAST_SOURCES = 50_000
WORD = r"[^\\x20\\x09-\\x0D]+"


def measure(documents: DataFrame, *, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Add ``size`` (words between ASCII white space; null text: 0) and ``coin`` (the document's own hash).

    Columns of these names are replaced.
    """
    return documents.withColumns({
        "size": F.coalesce(F.expr(f"regexp_count(`{text}`, '{WORD}')"), F.lit(0)).cast("long"),
        "coin": F.xxhash64(key, text),
    })


def source_targets(
    sources: DataFrame, *, weights: tuple[int, ...] = (5, 2, 1), share: float = 1.5, most: float = 2.0
) -> DataFrame:
    """Add ``target`` to rows of (source, source_size).

    Sources in code-point order, null last, take ``weights`` in turn and
    share ``share`` times all words. No target exceeds ``most`` times its
    source; what exceeds it is shared again among the others by weight.
    """
    ordered = sources.orderBy(F.col("source").asc_nulls_last())
    ranked = ordered.rdd.zipWithIndex().map(lambda x: (x[0][0], x[0][1], float(weights[x[1] % len(weights)])))
    ranked = materialize(ranked.toDF("source string, source_size long, weight double"), "source-weights")
    full = F.col("source_size") * most
    budget, level = (ranked.agg(F.sum("source_size")).first()[0] or 0) * share, 0.0
    while True:  # each turn fills at least one more source
        filled = full <= F.col("weight") * level
        taken, weight = ranked.agg(F.sum(F.when(filled, full)), F.sum(F.when(~filled, F.col("weight")))).first()
        higher = (budget - (taken or 0.0)) / weight if weight else level
        if higher <= level * (1 + 1e-12):
            break
        level = higher
    return ranked.withColumn("target", F.least(full, F.col("weight") * level)).drop("weight")


def _copies(seed: object) -> str:
    """SQL for the copies of a document under a seed: floor(rate), and one more by the coin."""
    coin = f"shiftrightunsigned(xxhash64(coin, {seed}), 11) * {2.0**-53!r}D"
    return f"(CAST(floor(rate) AS BIGINT) + CAST({coin} < rate - floor(rate) AS BIGINT))"


def mix_sources(
    measured: DataFrame,
    *,
    source: str = "source",
    weights: tuple[int, ...] = (5, 2, 1),
    share: float = 1.5,
    most: float = 2.0,
    seeds: int = 32,
) -> DataFrame:
    """Add ``source_size``, ``target`` and ``copies`` to measured documents, one row each.

    ``measured`` comes from ``measure``; it is read three times, so store it
    first where computing it costs more than reading it. Null is a source of
    its own. Identical rows get the same number of copies. Columns named as
    the added ones are replaced; an empty table stays empty.
    """
    measured = measured.drop("source_size", "target", "copies", "rate", "seed", "mix_source")
    sizes = measured.groupBy(F.col(source).cast("string").alias("source")).agg(F.sum("size").alias("source_size"))
    plan = source_targets(sizes, weights=weights, share=share, most=most).select(
        F.col("source").alias("mix_source"),
        "source_size",
        "target",
        F.when(F.col("source_size") > 0, F.least(F.lit(most), F.col("target") / F.col("source_size"))).otherwise(0.0).alias("rate"),
    )
    few = plan.count() <= BROADCAST_SOURCES

    def planned(rows: DataFrame, plan: DataFrame) -> DataFrame:
        return rows.join(F.broadcast(plan) if few else plan, rows[source].cast("string").eqNullSafe(plan["mix_source"]))

    tried = [F.expr(f"sum(size * {_copies(k)}) AS taken{k}") for k in range(seeds)]
    totals = planned(measured.select(source, "size", "coin"), plan).groupBy("mix_source", "target").agg(*tried)
    misses = F.expr(f"array({', '.join(f'struct(abs(taken{k} - target) AS miss, {k} AS seed)' for k in range(seeds))})")
    best = totals.select(F.col("mix_source").alias("of"), F.array_min(misses)["seed"].alias("seed"))
    plan = materialize(plan.join(best, plan["mix_source"].eqNullSafe(best["of"])).drop("of"), "mix-plan")
    return planned(measured, plan).withColumn("copies", F.expr(_copies("seed"))).drop("mix_source", "rate", "seed")


def repeat_documents(mixed: DataFrame) -> DataFrame:
    """Every mixed document ``copies`` times, without the columns that the mix added."""
    again = F.explode(F.array_repeat(F.lit(0), F.col("copies").cast("int"))).alias("copy")
    return mixed.select("*", again).drop("copy", "copies", "size", "coin", "source_size", "target")
