"""The daily calendar that metrics are placed on."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

CALENDAR_FLOOR = dt.date(2000, 1, 1)
LOOKBACK_MONTHS = 120
LOOKAHEAD_DAYS = 30


def spine_bounds(as_of: Column) -> tuple[Column, Column]:
    start = F.greatest(F.lit(CALENDAR_FLOOR), F.add_months(as_of, -LOOKBACK_MONTHS))
    end = F.date_add(as_of, LOOKAHEAD_DAYS)
    return start, end


def time_spine(spark: SparkSession, as_of: dt.date) -> DataFrame:
    """One ``date_day`` per day from the later of 2000-01-01 and ``as_of`` minus
    120 months, through ``as_of`` plus 30 days, both ends included."""
    start, end = spine_bounds(F.lit(as_of))
    return spark.range(1).select(F.explode(F.sequence(start, end)).alias("date_day"))


def time_spine_for_run(eval_points: DataFrame, as_of: dt.date) -> DataFrame:
    """The calendar of a run whose evaluation date must be a submitted one.

    The check is part of the plan: when ``as_of`` is not an ``eval_date`` of
    ``eval_points`` the job fails when it runs, and returns no rows.
    """
    at = F.lit(as_of)
    start, end = spine_bounds(at)
    known = eval_points.agg(F.count_if(F.col("eval_date") == at).alias("n"))
    days = F.when(
        F.col("n") > 0, F.sequence(start, end)
    ).otherwise(F.raise_error(F.lit(f"evaluation date {as_of} is not a submitted evaluation date")).cast("array<date>"))
    return known.select(F.explode(days).alias("date_day"))
