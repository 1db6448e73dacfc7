"""The policy register: which term covered a claim, which days no term covered, how many policies a period had.

A term covers the days from its effective date up to the day it ends or is
cancelled, that day excluded. Policy numbers match without leading and trailing
spaces. Every operation first reduces the register to at most a row per policy
and day, so that a master policy with millions of certificates is no hot key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Size of the monthly summaries: 2^14 counters, a standard error below 1%.
SKETCH_BITS = 14


def covering_terms(register: DataFrame) -> DataFrame:
    """``policy, starts, ends`` and the term's own columns, for terms that cover at least one day."""
    return register.selectExpr(
        "trim(pol_nbr) AS policy", "eff_date AS starts", "least(exp_date, cancelled_on) AS ends", "term_no", "eff_date", "exp_date"
    ).where("exp_date IS NOT NULL AND starts < ends")


def terms_in_force(claims: DataFrame, register: DataFrame, *, policy: str = "policy_id", day: str = "loss_date") -> DataFrame:
    """Add ``term_no, term_eff_date, term_exp_date`` to every claim: the term in force on its ``day``, NULL if none was.

    Of several terms the one that began last counts, then the highest number,
    then the latest end. Terms and claim dates meet by policy, each date once,
    whatever the number of claims.
    """
    dates = claims.select(F.trim(policy).alias("policy"), F.col(day).alias("on")).where("policy IS NOT NULL AND on IS NOT NULL").distinct()
    # a term never counts if another that starts on its day lasts as long and goes before it; this leaves few for each day
    longer = Window.partitionBy("policy", "starts").orderBy(F.desc("ends"), F.desc("term_no"), F.desc("exp_date")).rowsBetween(Window.unboundedPreceding, -1)
    rank = F.struct("term_no", "exp_date")
    terms = covering_terms(register).withColumn("before", F.max(rank).over(longer)).where(F.col("before").isNull() | (rank > F.col("before"))).drop("before")
    chosen = (
        dates.join(terms, "policy").where("starts <= on AND on < ends")
        .groupBy("policy", "on").agg(F.max(F.struct("eff_date", "term_no", "exp_date")).alias("term"))
    )
    return claims.join(chosen, (F.trim(policy) == chosen["policy"]) & (F.col(day) == chosen["on"]), "left").select(
        *claims.columns, "term.term_no", F.col("term.eff_date").alias("term_eff_date"), F.col("term.exp_date").alias("term_exp_date")
    )


def coverage_gaps(register: DataFrame) -> DataFrame:
    """Each unbroken run of days between a policy's first and last covered day that no term covers."""
    # of the terms that start on one day, the longest covers all that the others do
    runs = covering_terms(register).groupBy("policy", "starts").agg(F.max("ends").alias("ends"))
    earlier = Window.partitionBy("policy").orderBy("starts").rowsBetween(Window.unboundedPreceding, -1)
    return runs.withColumn("covered_until", F.max("ends").over(earlier)).where("covered_until < starts").selectExpr(
        "policy AS policy_id", "covered_until AS gap_start", "date_sub(starts, 1) AS gap_end", "datediff(starts, covered_until) AS uncovered_days"
    )


def monthly_policies(register: DataFrame) -> DataFrame:
    """A summary for each month in which terms start: a mergeable sketch of the policies that they belong to."""
    return register.where("eff_date IS NOT NULL").groupBy(F.trunc("eff_date", "month").alias("month")).agg(
        F.hll_sketch_agg(F.trim("pol_nbr"), SKETCH_BITS).alias("policies")
    )


def distinct_policies(summaries: DataFrame) -> DataFrame:
    """Distinct policies with a term starting in any range of months, from the monthly summaries alone.

    For every first month, the sketches from there on are merged one after
    the other, so each range costs one merge.
    """
    so_far = F.collect_list("month").over(Window.partitionBy(F.lit(0)).orderBy("month"))  # a row for each month
    ranges = summaries.withColumn("months", so_far).select("month", "policies", F.explode("months").alias("from_month"))
    merged = F.hll_union_agg("policies").over(Window.partitionBy("from_month").orderBy("month"))
    return ranges.select("from_month", F.col("month").alias("to_month"), F.hll_sketch_estimate(merged).alias("distinct_policies"))
