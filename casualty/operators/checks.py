"""Data checks: each returns the rows or values that break a rule.

Single checks (``check_not_null``, ``reconcile_premium``, ...) are lazy
DataFrames of violations; an empty result is a pass.

A suite of checks over one frame is evaluated in one pass
(``evaluate_checks``): every row emits a small ``(check_no, value)``
entry for each check it breaks, and one grouped aggregate (partial on the map
side, so only distinct offending values cross the shuffle) gives each
check's failures. The whole declared suite of a run reads the feed once.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from decimal import Decimal
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casualty.config import EARNED_TOLERANCE
from casualty.sources.literals import literal_table, sql_literal

# How a check counts its failures.
ROWS = "rows"  # offending rows
DISTINCT = "distinct"  # distinct offending values
DUPLICATED = "duplicated"  # distinct values on more than one row
AMOUNT = "amount"  # a total, not a failure count (feeds reconciliation checks)


def _ref(column: str) -> str:
    return f"`{column}`"


def _text_list(values: Sequence[str]) -> str:
    return ", ".join(sql_literal(str(v)) for v in values)


@dataclass(frozen=True)
class Check:
    """One declared check of one table, as SQL over that table's columns.

    ``violation`` selects the offending rows, ``value`` gives the offending
    value (unused by row-count checks), ``scope`` limits the rows the check
    looks at. Being SQL text, a whole suite compiles to one expression.
    """

    table: str
    name: str
    column: str | None
    violation: str
    counts: str = ROWS
    value: str | None = None
    scope: str | None = None
    severity: str = "error"
    accepted: tuple[str, ...] | None = field(default=None)

    def condition(self) -> str:
        return self.violation if self.scope is None else f"({self.scope}) AND ({self.violation})"


def not_null(table: str, column: str, *, scope: str | None = None, severity: str = "error") -> Check:
    return Check(table, "not_null", column, f"{_ref(column)} IS NULL", scope=scope, severity=severity)


def accepted_values(
    table: str, column: str, accepted: Sequence[str], *, scope: str | None = None, severity: str = "error"
) -> Check:
    """Values outside ``accepted``, compared exactly as text; NULL passes."""
    text = f"CAST({_ref(column)} AS STRING)"
    return Check(
        table,
        "accepted_values",
        column,
        f"{_ref(column)} IS NOT NULL AND {text} NOT IN ({_text_list(accepted)})",
        counts=DISTINCT,
        value=text,
        scope=scope,
        severity=severity,
        accepted=tuple(accepted),
    )


def unique(table: str, column: str, *, scope: str | None = None, severity: str = "error") -> Check:
    """Non-NULL values present on more than one row."""
    return Check(
        table, "unique", column, f"{_ref(column)} IS NOT NULL", counts=DUPLICATED,
        value=f"CAST({_ref(column)} AS STRING)", scope=scope, severity=severity,
    )


def expression(
    table: str, predicate: str, column: str | None = None, *, scope: str | None = None,
    severity: str = "error", name: str = "expression",
) -> Check:
    """Rows where the SQL ``predicate`` is false; a NULL predicate passes."""
    return Check(table, name, column, f"NOT coalesce({predicate}, TRUE)", scope=scope, severity=severity)


def row_check(
    table: str, name: str, violation: str, *, scope: str | None = None, severity: str = "error"
) -> Check:
    """Rows where the SQL ``violation`` holds."""
    return Check(table, name, None, violation, scope=scope, severity=severity)


def amount(table: str, name: str, value: str, *, scope: str | None = None) -> Check:
    """A total carried through the same pass (used by reconciliation-style checks)."""
    return Check(table, name, None, "TRUE", counts=AMOUNT,
                 value=f"CAST({value} AS DECIMAL(38,3))", scope=scope, severity="info")


def _meta(df: DataFrame, checks: Sequence[Check]) -> DataFrame:
    rows = [(i, c.table, c.name, c.column, c.severity, c.counts) for i, c in enumerate(checks)]
    return literal_table(
        df.sparkSession, rows,
        "check_no int, table_name string, check_name string, check_column string, severity string, counts string",
    )


def violation_counts(df: DataFrame, checks: Sequence[Check]) -> DataFrame:
    """``(check_no, value, n_records, total)`` for every check and offending value.

    One pass over ``df``. A row emits an entry for each check it breaks, or a
    single empty one, and its first entry carries the amounts to be totalled.
    Row-count checks collapse to one group per check; value checks keep one
    group per distinct offending value. Totals may be spread over several rows.
    """
    entries, amounts = [], {}
    for i, c in enumerate(checks):
        if c.counts == AMOUNT:
            amounts[i] = f"CASE WHEN {c.condition()} THEN {c.value} END"
        else:
            value = f"CAST({c.value} AS STRING)" if c.counts in (DISTINCT, DUPLICATED) else "CAST(NULL AS STRING)"
            entries.append(f"CASE WHEN {c.condition()} THEN named_struct('check_no', {i}, 'value', {value}) END")
    broken = f"CAST(array_compact(array({', '.join(entries)})) AS ARRAY<STRUCT<check_no: INT, value: STRING>>)"
    counts = (
        df.selectExpr(*[f"{a} AS amount_{i}" for i, a in amounts.items()], f"posexplode_outer({broken}) AS (place, entry)")
        .groupBy(F.col("entry.check_no").alias("check_no"), F.col("entry.value").alias("value"))
        .agg(
            F.count(F.lit(1)).alias("n_records"),
            *[F.expr(f"sum(CASE WHEN coalesce(place, 0) = 0 THEN amount_{i} END) AS amount_{i}") for i in amounts],
        )
    )
    found = ["check_no, value, n_records, CAST(NULL AS DECIMAL(38,3))"]
    found += [f"{i}, CAST(NULL AS STRING), 0L, CAST(amount_{i} AS DECIMAL(38,3))" for i in amounts]
    return counts.selectExpr(f"stack({len(found)}, {', '.join(found)}) AS (check_no, value, n_records, total)").where(
        "check_no IS NOT NULL AND (n_records > 0 OR total IS NOT NULL)"
    )


def summarize(counts: DataFrame, df: DataFrame, checks: Sequence[Check]) -> DataFrame:
    """One row per check: table, check, column, severity, failures, total, status."""
    meta = _meta(df, checks)
    per_check = (
        counts.join(F.broadcast(meta.select("check_no", "counts")), "check_no")
        .groupBy("check_no")
        .agg(
            F.sum(
                F.when(F.col("counts") == ROWS, F.col("n_records"))
                .when(F.col("counts") == DISTINCT, F.lit(1))
                .when(F.col("counts") == DUPLICATED, F.when(F.col("n_records") > 1, F.lit(1)))
            ).alias("failures"),
            F.sum("total").alias("total"),
        )
    )
    return (
        meta.join(per_check, "check_no", "left")
        .select(
            "check_no", "table_name", "check_name", "check_column", "severity",
            F.coalesce("failures", F.lit(0)).cast("bigint").alias("failures"),
            "total",
        )
        .withColumn("status", status_of("failures", "severity"))
    )


def status_of(failures: str, severity: str) -> Column:
    return F.when(F.col(failures) == 0, F.lit("pass")).otherwise(F.col(severity))


def offending_values(df: DataFrame, checks: Sequence[Check]) -> DataFrame:
    """``(table_name, check_column, value, n_records)`` for value checks: each
    offending value with the number of rows holding it."""
    meta = _meta(df, checks)
    return (
        violation_counts(df, checks)
        .where(F.col("value").isNotNull())
        .join(F.broadcast(meta), "check_no")
        .select("table_name", "check_column", "value", F.col("n_records").cast("bigint"))
    )


def evaluate_checks(df: DataFrame, checks: Sequence[Check]) -> DataFrame:
    """Evaluate a suite of checks over one frame in one pass; one report row per check."""
    return summarize(violation_counts(df, checks), df, checks)


def run_checks(tables: Mapping[str, DataFrame], checks: Sequence[Check]) -> DataFrame:
    """Evaluate checks over several tables, each table's checks in one pass over it.

    Returns ``table_name, check_name, check_column, severity, failures,
    status`` per check. Checks name their table; a check of a table not
    given is an error.
    """
    unknown = {c.table for c in checks} - set(tables)
    if unknown:
        raise KeyError(f"checks name tables that were not given: {sorted(unknown)}")
    reports = [
        evaluate_checks(df, own).drop("check_no", "total")
        for name, df in tables.items()
        if (own := [c for c in checks if c.table == name])
    ]
    out = reports[0]
    for other in reports[1:]:
        out = out.unionByName(other)
    return out


# --- single checks -------------------------------------------------------------


def check_not_null(df: DataFrame, column: str) -> DataFrame:
    """Rows where ``column`` is NULL."""
    return df.where(F.col(column).isNull())


def check_unique(df: DataFrame, column: str) -> DataFrame:
    """Non-NULL values of ``column`` that occur more than once, with their counts."""
    return (
        df.where(F.col(column).isNotNull()).groupBy(column)
        .agg(F.count(F.lit(1)).alias("n_records")).where("n_records > 1")
    )


def check_accepted_values(df: DataFrame, column: str, accepted: Sequence[str]) -> DataFrame:
    """Values of ``column`` outside ``accepted`` with their row counts; NULL passes."""
    text = F.col(column).cast("string")
    return (
        df.where(F.col(column).isNotNull() & ~text.isin(*accepted))
        .groupBy(text.alias("value")).agg(F.count(F.lit(1)).alias("n_records"))
    )


def check_expression(df: DataFrame, predicate: Column | str) -> DataFrame:
    """Rows where ``predicate`` (a Column or SQL text) is false; NULL passes."""
    cond = F.expr(predicate) if isinstance(predicate, str) else predicate
    return df.where(~F.coalesce(cond, F.lit(True)))


def ratio_parts(ratio: str) -> tuple[int, int]:
    """A decimal ratio as an exact fraction (numerator, denominator)."""
    f = Fraction(Decimal(ratio))
    return f.numerator, f.denominator


def above_share(part: Column, whole: Column, ratio: str) -> Column:
    """part > whole * ratio, exactly: both sides multiplied out in whole numbers."""
    num, den = ratio_parts(ratio)
    return part * F.lit(den) > whole * F.lit(num)


def below_share(part: Column, whole: Column, ratio: str) -> Column:
    """part < whole * ratio, exactly."""
    num, den = ratio_parts(ratio)
    return part * F.lit(den) < whole * F.lit(num)


def above_share_sql(part: str, whole: str, ratio: str) -> str:
    """SQL for part > whole * ratio, exactly (multiplied out in whole numbers)."""
    num, den = ratio_parts(ratio)
    return f"({part}) * {den} > ({whole}) * {num}"


def below_share_sql(part: str, whole: str, ratio: str) -> str:
    """SQL for part < whole * ratio, exactly."""
    num, den = ratio_parts(ratio)
    return f"({part}) * {den} < ({whole}) * {num}"


def earned_within_written() -> str:
    """Earned premium at most written premium plus the tolerance (SQL predicate)."""
    return f"prem <= wprem * CAST({EARNED_TOLERANCE} AS DECIMAL(4,3))"


def reconcile_premium(filtered: DataFrame, fact: DataFrame, tolerance: float = 0.001) -> DataFrame:
    """Error when the fact's written premium differs from the GL source's by the tolerance or more.

    Both totals read NULL premium as 0. ``diff_pct`` is a fraction of the
    source total and NULL when that total is 0 or NULL, so a zero or negative
    source total, or an empty fact, returns no row.
    """
    sides = filtered.select(F.col("wprem").alias("src"), F.lit(None).cast("long").alias("mart")).unionByName(
        fact.select(F.lit(None).cast("long").alias("src"), F.col("wprem").alias("mart"))
    )
    totals = sides.agg(
        F.coalesce(F.sum("src"), F.lit(0)).cast("bigint").alias("src_wprem"),
        F.coalesce(F.sum("mart"), F.lit(0)).cast("bigint").alias("mart_wprem"),
    )
    return _reconciliation_row(totals, tolerance)


def _reconciliation_row(totals: DataFrame, tolerance: float) -> DataFrame:
    diff = F.try_divide(
        F.abs(F.col("src_wprem") - F.col("mart_wprem")).cast("double"),
        F.nullif(F.col("src_wprem"), F.lit(0)).cast("double"),
    )
    return totals.select(
        F.lit("WPREM_RECONCILIATION_FAILED").alias("failure_reason"),
        "src_wprem",
        "mart_wprem",
        diff.alias("diff_pct"),
    ).where(F.col("diff_pct") >= F.lit(tolerance))


def check_loss_ratio(fact: DataFrame, low: str = "0.2", high: str = "2.0") -> DataFrame:
    """Warn when incurred indemnity over earned premium is strictly outside [low, high].

    Only when total earned premium is above 0. The bounds are compared in
    exact decimal arithmetic, so ratios of exactly ``low`` or ``high`` pass.
    """
    totals = fact.agg(
        F.coalesce(F.sum("prem"), F.lit(0)).cast("decimal(38,3)").alias("total_prem"),
        F.coalesce(F.sum("tl_inc_indem"), F.lit(0)).cast("bigint").alias("total_inc"),
    )
    return _loss_ratio_row(totals, low, high)


def _loss_ratio_row(totals: DataFrame, low: str, high: str) -> DataFrame:
    prem = F.col("total_prem")
    inc = F.col("total_inc").cast("decimal(38,3)")
    outside = below_share(inc, prem, low) | above_share(inc, prem, high)
    return totals.where((prem > 0) & outside).select(
        "total_prem",
        "total_inc",
        (F.col("total_inc").cast("double") / prem.cast("double")).alias("loss_ratio"),
    )


def check_negative_incurred(fact: DataFrame, limit: str = "0.05") -> DataFrame:
    """Warn when strictly more than ``limit`` of claim rows have negative incurred indemnity."""
    claims = fact.where(F.col("claim_id").isNotNull())
    totals = claims.agg(
        F.count_if(F.col("tl_inc_indem") < 0).cast("bigint").alias("neg_count"),
        F.count(F.lit(1)).cast("bigint").alias("total_claims"),
    )
    return _negative_incurred_row(totals, limit)


def _negative_incurred_row(totals: DataFrame, limit: str) -> DataFrame:
    neg = F.col("neg_count")
    total = F.col("total_claims")
    return totals.where((total > 0) & above_share(neg, total, limit)).select("neg_count", "total_claims", (F.lit(100.0) * neg / total).alias("neg_pct"))


def orphan_claim(wprem: str = "wprem") -> str:
    """A claim row whose written premium is zero or NULL (SQL predicate)."""
    return f"claim_id IS NOT NULL AND coalesce({wprem}, 0) = 0"


def check_orphan_claims(fact: DataFrame) -> DataFrame:
    """Warn on each claim row whose written premium is zero or NULL (a row filter)."""
    return fact.where(F.expr(orphan_claim())).select("policy_id", "claim_id", "wprem", "tl_inc_indem")
