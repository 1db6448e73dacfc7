"""Metrics over the fact: overall, by dimension, over time and on a calendar.

All are grouped sums and counts: a partial aggregate per task, one shuffle of
the partial results by group key, a final aggregate. A key holding a third of
the rows costs no more than any other, since each task collapses its rows for
that key before the shuffle. Grouping keys are compared exactly; a NULL key
forms its own group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casualty.functions.metrics import ALL_METRICS, metric_columns

# Categorical dimensions and entities of the fact that metrics may be grouped by.
DIMENSIONS = (
    "carrier_code", "policy_size_band", "st", "sub", "class", "cov", "sol", "claim_status",
)
ENTITIES = ("submission_id", "policy_id", "location_id", "claim_id", "claimant_id")

# Time axes; the evaluation date is the default.
TIME_AXES = ("eval_date", "policy_eff_date", "policy_exp_date", "status_date")
GRAINS = ("day", "week", "month", "quarter", "year")


def metrics_by(
    fact: DataFrame,
    by: Sequence[str | Column] = (),
    metrics: Sequence[str] = ALL_METRICS,
    where: Column | None = None,
) -> DataFrame:
    """Metrics overall (no ``by``) or per group of ``by`` columns."""
    rows = fact if where is None else fact.where(where)
    aggs = metric_columns(metrics)
    return rows.groupBy(*by).agg(*aggs) if by else rows.agg(*aggs)


def metrics_cube(fact: DataFrame, by: Sequence[str], metrics: Sequence[str] = ALL_METRICS) -> DataFrame:
    """Metrics for every combination of ``by`` columns, with all subtotals and the total.

    ``grouped_by`` names a row's columns, joined by commas, and tells a
    subtotal from a group of NULLs; it is empty for the total. All metrics
    add up, so the subtotals come from the finest groups, not from the fact.
    """
    finest = metrics_by(fact, by, metrics)
    names = F.concat_ws(",", *(F.when(F.grouping(c) == 0, c) for c in by)).alias("grouped_by")
    totals = finest.cube(*by).agg(names, *(F.sum(m).cast(finest.schema[m].dataType).alias(m) for m in metrics))
    return totals.select("grouped_by", *by, *metrics)


def period(c: Column | str, grain: str) -> Column:
    """The first day of the ``grain`` period holding a date (weeks start on Monday)."""
    col = F.col(c) if isinstance(c, str) else c
    if grain == "day":
        return col
    if grain not in GRAINS:
        raise ValueError(f"unknown grain {grain!r}; known: {', '.join(GRAINS)}")
    return F.trunc(col, grain)


def metrics_over_time(
    fact: DataFrame,
    time_col: str = "eval_date",
    grain: str = "day",
    by: Sequence[str] = (),
    metrics: Sequence[str] = ALL_METRICS,
    period_name: str | None = None,
) -> DataFrame:
    """Metrics per period of a time axis, optionally also by dimensions."""
    if time_col not in TIME_AXES:
        raise ValueError(f"unknown time axis {time_col!r}; known: {', '.join(TIME_AXES)}")
    name = period_name or (time_col if grain == "day" else f"{time_col}_{grain}")
    return metrics_by(fact, [period(time_col, grain).alias(name), *by], metrics)


def metrics_on_spine(
    fact: DataFrame,
    spine: DataFrame,
    time_col: str = "eval_date",
    grain: str = "day",
    metrics: Sequence[str] = ALL_METRICS,
    period_name: str = "date_day",
) -> DataFrame:
    """Metrics placed on every period of a calendar, empty periods included with NULLs.

    ``spine`` has one ``date_day`` per day. Rows dated outside the calendar,
    or undated, are left out. The fact is aggregated before it meets the
    calendar, so the join handles a row per period.
    """
    periods = spine.select(period("date_day", grain).alias(period_name)).distinct()
    return periods.join(metrics_by(fact, [period(time_col, grain).alias(period_name)], metrics), period_name, "left")
