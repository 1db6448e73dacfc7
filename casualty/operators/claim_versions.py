"""Claims as a sequence of valuations: corrections, history and the losses still to be reported.

A claim system sends a claim's full state as a numbered version each time it
changes. Versions arrive late, twice or corrected. The landing that came last
counts, so what follows does not depend on the order of arrival.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from casualty.functions.cleaning import normalize_asl, null_sentinel_sql
from casualty.functions.dates import LOSS_DATE_LAYOUTS, parse_mixed_date
from casualty.operators.enrich import add_subline
from casualty.schemas import CLAIM_VERSION_COLUMNS
from casualty.sources.lookups import Lookups

VERSION = ("claim_nbr", "version_no")
#: What a version says about its claim.
STATE = tuple(name for name, _ in CLAIM_VERSION_COLUMNS if name not in (*VERSION, "src_file", "loaded_at"))
_WHOLE = f"struct({', '.join(name for name, _ in CLAIM_VERSION_COLUMNS)})"


def corrections(versions: DataFrame) -> DataFrame:
    """A row for each value of a version that a later landing changed: from what, to what, and by which file.

    Landings at the same moment count as one, the greatest by their columns in order.
    """
    landings = versions.groupBy(*VERSION, "loaded_at").agg(F.max(F.expr(_WHOLE)).alias("new"))
    before = F.lag("new").over(Window.partitionBy(*VERSION).orderBy("loaded_at"))
    changed = ", ".join(f"struct('{c}' AS column_name, CAST(old.{c} AS STRING) AS old_value, CAST(new.{c} AS STRING) AS new_value)" for c in STATE)
    pairs = landings.withColumn("old", before).where("old IS NOT NULL")
    listed = pairs.select(*VERSION, F.col("loaded_at").alias("corrected_at"), F.expr(f"inline(filter(array({changed}), v -> NOT v.old_value <=> v.new_value))"), "new.src_file")
    return listed.select(*VERSION, "corrected_at", "column_name", "old_value", "new_value", "src_file")


def history(versions: DataFrame) -> DataFrame:
    """One row per version with the days it held: ``valid_from``, and ``valid_to``, when the next one took over."""
    latest = versions.groupBy(*VERSION).agg(F.max(F.struct("loaded_at", F.expr(_WHOLE).alias("row"))).alias("last")).select(*VERSION, *(f"last.row.{c}" for c in STATE))
    following = F.lead("valued_on").over(Window.partitionBy("claim_nbr").orderBy("valued_on", "version_no"))
    state = [c for c in STATE if c not in ("action", "valued_on")]
    return latest.select(*VERSION, "action", F.col("valued_on").alias("valid_from"), following.alias("valid_to"), *state)


def incurred_triangle(histories: DataFrame, lookups: Lookups, last_year: int) -> DataFrame:
    """Incurred losses by subline, accident year and ``development_year``, as known at the end of each year.

    A claim belongs to the subline and accident year of its state at the end
    of ``last_year``; without either it is left out. Every version adds its
    amount to the year ends on which it held.
    """
    at_end = f"valid_from <= DATE '{last_year}-12-31' AND (valid_to IS NULL OR valid_to > DATE '{last_year}-12-31')"
    final = F.max(F.when(F.expr(at_end), F.struct("acc_dt", "asl"))).over(Window.partitionBy("claim_nbr"))
    amount = "CASE WHEN action = 'VOID' THEN 0 ELSE coalesce(pd_indem, 0) + coalesce(case_rsv, 0) - coalesce(recovery_amt, 0) END"
    states = histories.select("valid_from", "valid_to", F.expr(f"CAST({amount} AS DECIMAL(38,1))").alias("incurred"), final.alias("final"))
    states = states.select("valid_from", "valid_to", "incurred", "final.acc_dt", normalize_asl("final.asl").alias("asl_normalized"))
    dated = add_subline(states, lookups).withColumn("acc_year", F.year(parse_mixed_date(null_sentinel_sql("acc_dt"), LOSS_DATE_LAYOUTS)))
    years = f"sequence(greatest(year(valid_from), acc_year), least(coalesce(year(valid_to) - 1, {last_year}), {last_year}))"
    held = f"greatest(year(valid_from), acc_year) <= least(coalesce(year(valid_to) - 1, {last_year}), {last_year})"
    return (
        dated.where(f"sub IS NOT NULL AND {held}")
        .select("sub", "acc_year", "incurred", F.explode(F.expr(years)).alias("year"))
        .groupBy("sub", "acc_year", (F.col("year") - F.col("acc_year")).alias("development_year"))
        .agg(F.sum("incurred").cast("decimal(38,1)").alias("incurred"))
    )


def ultimate_losses(triangle: DataFrame, last_year: int) -> DataFrame:
    """Chain-ladder projection of each accident year's final losses, by subline, from its triangle.

    A factor tells how much losses grew in one year of development, over all
    accident years old enough to show it; it is 1 where there were none to grow.
    """
    ages = triangle.selectExpr("sub AS of_sub", "acc_year", "incurred", "inline(array(struct(development_year AS age, 'before' AS side), struct(development_year - 1 AS age, 'after' AS side)))")
    sides = ages.where(f"age >= 0 AND acc_year + age < {last_year}").groupBy("of_sub", "age").pivot("side", ["before", "after"]).agg(F.sum("incurred"))
    factors = sides.selectExpr("of_sub", "age", "CASE WHEN before > 0 THEN CAST(coalesce(after, 0) AS DOUBLE) / CAST(before AS DOUBLE) ELSE 1D END AS factor")
    latest = triangle.where(f"acc_year + development_year = {last_year}").select("sub", "acc_year", "incurred")
    ahead = (F.col("sub") == F.col("of_sub")) & (F.col("age") >= last_year - F.col("acc_year"))
    projected = latest.join(factors, ahead, "left").groupBy("sub", "acc_year", "incurred").agg(F.coalesce(F.product("factor"), F.lit(1.0)).alias("development_factor"))
    return projected.selectExpr(
        "*", "CAST(incurred AS DOUBLE) * development_factor AS ultimate_losses", "CAST(incurred AS DOUBLE) * (development_factor - 1) AS unreported_losses"
    )
