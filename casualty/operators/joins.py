"""Joins of the feed against its lookups.

Lookups are small reference tables, and there are three ways to apply one:

* rows known and few (the defaults, or a measured code book): the lookup is
  written into the plan as an expression, a literal map for codes and a
  CASE chain for bands. No join, no broadcast job; the whole enrichment stays
  in one generated-code stage.
* size measured and under the broadcast limit: a broadcast join, so the feed
  is never shuffled.
* larger: an ordinary shuffle join for codes; for bands an equi-join on a
  coarse bucket of the value (its signed number of decimal digits), so the
  range test only runs within one bucket. These keys are few and can be
  hot (one line of business, one premium size); adaptive execution's
  skew-join handling splits such partitions of the feed side.

All are left joins: every feed row is kept, and a row without a match gets
NULL. Overlapping bands would repeat rows, as a join does, so a band set
that overlaps is never turned into an expression.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casualty.sources.literals import sql_literal
from casualty.sources.lookups import MAX_BROADCAST_LOOKUP_ROWS, Lookups

# code set -> (lookup frame attribute, its key column, its value column)
_CODE_SETS = {
    "asl_subline": ("subline", "asl_normalized", "subline"),
    "asl_coverage": ("coverage", "asl_normalized", "coverage_trigger"),
    "claim_status": ("claim_status", "raw_status", "status_code"),
}
_BAND_SETS = {"policy_size": "policy_bands", "loss_size": "loss_bands"}


def _fits_broadcast(max_rows: int | None) -> bool:
    return max_rows is not None and max_rows <= MAX_BROADCAST_LOOKUP_ROWS


def _inline_codes(rows) -> bool:
    return rows is not None and len({r[1] for r in rows}) == len(rows) and all(r[1] is not None for r in rows)


def _inline_bands(rows, cap: int) -> bool:
    if rows is None:
        return False
    bands = [(r[3], cap if r[4] is None else r[4]) for r in rows if r[3] is not None]
    return _disjoint([(lo, hi) for lo, hi in bands if lo <= hi])


def keeps_rows(lookups: Lookups) -> bool:
    """True when every lookup is applied as an expression, so no stage can add rows."""
    return all(_inline_codes(lookups.set_rows(s)) for s in _CODE_SETS) and all(
        _inline_bands(lookups.set_rows(s), 10**18) for s in _BAND_SETS
    )


def lookup_column(lookups: Lookups, code_set: str, key: str) -> Column | None:
    """The code set's label for column ``key`` as an expression, when the set's
    rows are known and its codes unique; else None (the set must be joined)."""
    rows = lookups.set_rows(code_set)
    if not _inline_codes(rows):
        return None
    if not rows:
        return F.lit(None).cast("string")
    pairs = ", ".join(f"{sql_literal(r[1])}, {sql_literal(r[2])}" for r in rows)
    return F.expr(f"CAST(try_element_at(map({pairs}), {key}) AS STRING)")


def band_sql(lookups: Lookups, code_set: str, value: str, *, cap: int, guard: str | None = None) -> str | None:
    """SQL for the band holding ``value``, when the band set's rows are known and
    disjoint; else None (the set must be joined)."""
    rows = lookups.set_rows(code_set)
    if not _inline_bands(rows, cap):
        return None
    bands = [(r[1], r[3], cap if r[4] is None else r[4]) for r in rows if r[3] is not None]
    arms = " ".join(f"WHEN {value} BETWEEN {lo} AND {hi} THEN {sql_literal(name)}" for name, lo, hi in bands)
    banded = f"CASE {arms} END" if bands else "NULL"
    if guard is not None:
        banded = f"CASE WHEN {guard} THEN {banded} END"
    return f"CAST({banded} AS STRING)"


def lookup_join(df: DataFrame, lookups: Lookups, code_set: str, key: str, alias: str) -> DataFrame:
    """Left join a code lookup: add ``alias`` = the code set's label for column ``key``."""
    inline = lookup_column(lookups, code_set, key)
    if inline is not None:
        return df.withColumn(alias, inline)
    attr, right_key, value = _CODE_SETS[code_set]
    right = getattr(lookups, attr).select(F.col(right_key).alias("__lk_key"), F.col(value).alias(alias))
    if _fits_broadcast(lookups.max_rows):
        right = F.broadcast(right)
    return df.join(right, F.col(key) == F.col("__lk_key"), "left").drop("__lk_key")


def _bucket(c: Column) -> Column:
    """Signed number of decimal digits: a coarse key that rises with the value."""
    digits = F.length(F.abs(c).cast("string"))
    return F.when(c < 0, -digits).otherwise(digits)


def _disjoint(bands: list[tuple[int, int]]) -> bool:
    ordered = sorted(bands)
    return all(a[1] < b[0] for a, b in zip(ordered, ordered[1:]))


def band_join(
    df: DataFrame,
    lookups: Lookups,
    code_set: str,
    value: str,
    alias: str,
    *,
    cap: int,
    guard: str | None = None,
) -> DataFrame:
    """Left range join: ``alias`` = the band whose inclusive bounds hold ``value``.

    ``value`` and ``guard`` are SQL expressions over ``df``'s columns. A
    band's NULL ``band_max`` is read as ``cap``; a band with NULL ``band_min``
    matches nothing. ``guard`` limits which rows are banded at all; other
    rows get NULL.
    """
    inline = band_sql(lookups, code_set, value, cap=cap, guard=guard)
    if inline is not None:
        return df.withColumn(alias, F.expr(inline))
    lo, hi = F.col("__band_min"), F.col("__band_max")
    right = getattr(lookups, _BAND_SETS[code_set]).select(
        F.col("band").alias(alias),
        F.col("band_min").alias("__band_min"),
        F.coalesce(F.col("band_max"), F.lit(cap).cast("bigint")).alias("__band_max"),
    )
    cond = F.expr(value).between(lo, hi)
    if guard is not None:
        cond = F.expr(guard) & cond
    if _fits_broadcast(lookups.max_rows):
        return df.join(F.broadcast(right), cond, "left").drop("__band_min", "__band_max")
    # Too large to broadcast: give each band every digit-count bucket it spans,
    # then equi-join on the bucket; a value meets only the bands of its bucket.
    spans = right.where(lo.isNotNull() & (lo <= hi)).withColumn(
        "__span_bucket", F.explode(F.sequence(_bucket(lo), _bucket(hi)))
    )
    keyed = df.withColumn("__bucket", _bucket(F.expr(value)))
    joined = keyed.join(spans, (F.col("__bucket") == F.col("__span_bucket")) & cond, "left")
    return joined.drop("__bucket", "__span_bucket", "__band_min", "__band_max")
