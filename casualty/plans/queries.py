"""Named queries over a folder of tables.

Each query takes a Spark session and a folder holding the tables as Parquet
(``<folder>/<table>.parquet``: ``gl_feed``, ``gl_feed_alt``, ``gl_feed_sites``,
``ref_codes``, ``eval_points``) and returns a DataFrame. Unless a query says otherwise, the
run is carrier ``CARRIER_B`` (``gl_feed``) as of 2025-12-31 with the default
lookups; the second carrier ``CARRIER_A`` lands ``gl_feed_alt`` in its own
layout, and the third, ``CARRIER_C``, adds location and claimant ids in
``gl_feed_sites``.

Queries that store tables write under a fresh folder of the session's
shared root (``spark.checkpoint.dir``, else the warehouse folder).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casualty.config import RunConfig
from casualty.functions.metrics import ALL_METRICS
from casualty.operators import claim_versions, terms
from casualty.operators.calendar import time_spine_for_run
from casualty.operators.checks import (
    check_expression,
    check_loss_ratio as loss_ratio_check,
    check_negative_incurred as negative_incurred_check,
    check_orphan_claims as orphan_claims_check,
    earned_within_written,
    evaluate_checks,
    offending_values,
    reconcile_premium as reconcile_premium_check,
)
from casualty.operators.fact import Stages, build_fact, build_stages, build_union_fact, checked_frame
from casualty.operators.flags import QC_FLAG_NAMES
from casualty.operators.metrics import metrics_by, metrics_cube as cube_metrics, metrics_on_spine, period
from casualty.operators.standardize import stage_feed
from casualty.plans import jobs
from casualty.plans.carrier_codes import build_carriers_fact
from casualty.plans.feed_review import repeated_rows, trace_errors
from casualty.plans.suite import fact_checks, gl_stage_checks, run_check_suite as check_suite, staged_checks
from casualty.sources.export import export_submissions, read_submissions
from casualty.sources.feed import ALT_CARRIER_LAYOUT, read_feed as read_raw_feed
from casualty.sources.literals import literal_table
from casualty.sources.lookups import (
    Lookups,
    default_code_book,
    load_lookups as load_code_book,
    validate_code_book as validate_book,
)
from casualty.sources.tables import (
    new_run_folder,
    read_fact,
    read_fact_partition as read_partition,
    shared_root,
    store_fact,
)

MAIN = RunConfig("CARRIER_B", dt.date(2025, 12, 31))
ALT = RunConfig("CARRIER_A", dt.date(2025, 12, 31))
SITES = RunConfig("CARRIER_C", dt.date(2025, 12, 31))
LATER = MAIN.as_of(dt.date(2026, 3, 31))


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def main_feed(spark: SparkSession, folder: str) -> DataFrame:
    return read_raw_feed(spark, f"{folder}/gl_feed.parquet")


def alt_feed(spark: SparkSession, folder: str) -> DataFrame:
    return read_raw_feed(spark, f"{folder}/gl_feed_alt.parquet", layout=ALT_CARRIER_LAYOUT)


def landed_feed(spark: SparkSession, folder: str) -> DataFrame:
    return read_raw_feed(spark, f"{folder}/gl_feed.parquet", landing_columns=True)


def sites_fact(spark: SparkSession, folder: str) -> DataFrame:
    feed = read_raw_feed(spark, f"{folder}/gl_feed_sites.parquet", site_columns=True)
    return build_fact(feed, SITES, Lookups.defaults(spark))


def main_stages(spark: SparkSession, folder: str, config: RunConfig = MAIN) -> Stages:
    return build_stages(main_feed(spark, folder), config, Lookups.defaults(spark))


def main_fact(spark: SparkSession, folder: str) -> DataFrame:
    return main_stages(spark, folder).fact


def union_fact(spark: SparkSession, folder: str) -> DataFrame:
    feeds = [(main_feed(spark, folder), MAIN), (alt_feed(spark, folder), ALT)]
    return build_union_fact(feeds, Lookups.defaults(spark))


def main_checked(spark: SparkSession, folder: str) -> DataFrame:
    return checked_frame(stage_feed(main_feed(spark, folder), MAIN), Lookups.defaults(spark))


# --- reading and standardizing ----------------------------------------------------


def read_feed(spark: SparkSession, folder: str) -> DataFrame:
    """The raw feed with its 23 declared columns and types, bound by name."""
    return read_raw_feed(spark, f"{folder}/gl_feed.parquet")


def clean_feed_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned identifiers and codes of every raw row."""
    return main_stages(spark, folder).staged.select(
        "policy_id", "claim_id", "state", "zip_cd", "asl_normalized", "class_cd", "top",
        "clm_status_raw", "tol", "wprem",
    )


def parse_feed_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Parsed policy, accident and report dates of every raw row."""
    return main_stages(spark, folder).staged.select(
        "policy_id", "claim_id", "policy_eff_date", "policy_exp_date", "acc_date", "rpt_date"
    )


def stage_feed_main(spark: SparkSession, folder: str) -> DataFrame:
    """The 24 staged columns of the main carrier's feed."""
    return main_stages(spark, folder).staged


def stage_feed_alt(spark: SparkSession, folder: str) -> DataFrame:
    """The 24 staged columns of the second carrier's feed, read through its layout."""
    return stage_feed(alt_feed(spark, folder), ALT)


def repeated_feed_rows(spark: SparkSession, folder: str) -> DataFrame:
    """GL rows that the carrier sent more than once, and what the fact counts again because of them."""
    return repeated_rows(landed_feed(spark, folder))


def trace_feed_errors(spark: SparkSession, folder: str) -> DataFrame:
    """Raw values that fail error checks, by landing file, for the carrier to correct and resend."""
    return trace_errors(landed_feed(spark, folder))


def filter_gl_lines(spark: SparkSession, folder: str) -> DataFrame:
    return main_stages(spark, folder).filtered


def enrich_policies(spark: SparkSession, folder: str) -> DataFrame:
    return main_stages(spark, folder).policies


def enrich_claims(spark: SparkSession, folder: str) -> DataFrame:
    return main_stages(spark, folder).claims


def band_losses(spark: SparkSession, folder: str) -> DataFrame:
    return main_stages(spark, folder).banded


def flag_quality(spark: SparkSession, folder: str) -> DataFrame:
    return main_stages(spark, folder).flagged


# --- single rules over GL rows ---------------------------------------------------------


def earned_premium(spark: SparkSession, folder: str) -> DataFrame:
    return main_stages(spark, folder).policies.select(
        "policy_id", "claim_id", "wprem", "policy_eff_date", "policy_exp_date", "prem"
    )


def policy_size_band(spark: SparkSession, folder: str) -> DataFrame:
    return main_stages(spark, folder).policies.select("policy_id", "claim_id", "wprem", "policy_size_band")


def claim_amounts(spark: SparkSession, folder: str) -> DataFrame:
    return main_stages(spark, folder).claims.select(
        "policy_id", "claim_id", "tl_paid_indem", "tl_inc_indem", "p_alae", "i_alae", "p_occs", "i_occs"
    )


def size_of_loss(spark: SparkSession, folder: str) -> DataFrame:
    return main_stages(spark, folder).banded.select("policy_id", "claim_id", "tl_inc_indem", "i_alae", "sol")


def coverage_and_periods(spark: SparkSession, folder: str) -> DataFrame:
    return main_stages(spark, folder).claims.select(
        "policy_id", "claim_id", "sub", "cov", "terr", "year", "qtr", "acc_year", "acc_qtr",
        "rep_year", "rep_qtr", "claim_status", "status_date",
    )


def quality_flags(spark: SparkSession, folder: str) -> DataFrame:
    return main_stages(spark, folder).flagged.select("policy_id", "claim_id", "qc_flag")


def qc_flag_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Rows raising each of the nine flags, and rows raising none (flag NONE)."""
    flags = main_stages(spark, folder).flagged.select(
        F.explode(F.coalesce(F.split("qc_flag", ";"), F.array(F.lit("NONE")))).alias("flag")
    )
    counts = flags.groupBy("flag").agg(F.count(F.lit(1)).alias("n"))
    names = literal_table(spark, [(n,) for n in (*QC_FLAG_NAMES, "NONE")], "flag string")
    return names.join(F.broadcast(counts), "flag", "left").select(
        "flag", F.coalesce("n", F.lit(0)).cast("bigint").alias("flagged_rows")
    )


# --- the fact ------------------------------------------------------------------------


def build_gl_fact(spark: SparkSession, folder: str) -> DataFrame:
    """Build, check and store the fact, publish it if no error check fails, and return it."""
    return _run_fact(spark, folder, MAIN)


def _run_fact(spark: SparkSession, folder: str, config: RunConfig) -> DataFrame:
    run = jobs.build_and_store_fact(
        spark, main_feed(spark, folder), config, Lookups.defaults(spark), default_code_book(spark),
        f"{shared_root(spark)}/gl-fact", eval_points=table(spark, folder, "eval_points"),
    )
    return run.fact


def build_gl_fact_as_of(spark: SparkSession, folder: str) -> DataFrame:
    """The fact rebuilt as of 2026-03-31."""
    return _run_fact(spark, folder, LATER)


def union_carriers_fact(spark: SparkSession, folder: str) -> DataFrame:
    """One fact over both carriers, stored as one partitioned table and read back."""
    path = f"{new_run_folder(spark, 'gl-fact-union')}/fact"
    fact = union_fact(spark, folder)
    for config in (MAIN, ALT):
        store_fact(spark, fact, path, config)
    return read_fact(spark, path)


def fact_with_carrier_codes(spark: SparkSession, folder: str) -> DataFrame:
    """One fact over all three carriers, each read through its own code book wherever that is fit for use."""
    sites = read_raw_feed(spark, f"{folder}/gl_feed_sites.parquet", site_columns=True)
    feeds = [(main_feed(spark, folder), MAIN), (alt_feed(spark, folder), ALT), (sites, SITES)]
    return build_carriers_fact(feeds, table(spark, folder, "carrier_codes"), new_run_folder(spark, "carriers-fact"))


def export_submission(spark: SparkSession, folder: str) -> DataFrame:
    """Each carrier's submission exported as delimited files, and read back from them."""
    path = f"{shared_root(spark)}/gl-fact-export"
    export_submissions(union_fact(spark, folder), path)
    return read_submissions(spark, path)


def upsert_fact_by_submission(spark: SparkSession, folder: str) -> DataFrame:
    """Three runs into one table: 2025-12-31, 2026-03-31, then 2025-12-31 again."""
    path = f"{new_run_folder(spark, 'gl-fact-upsert')}/fact"
    lookups = Lookups.defaults(spark)
    for config in (MAIN, LATER, MAIN):
        jobs.upsert_submission(spark, main_feed(spark, folder), config, lookups, path)
    return read_fact(spark, path)


def read_fact_partition(spark: SparkSession, folder: str) -> DataFrame:
    """Policy year 2024 of the main submission, read back from the stored fact."""
    path = f"{new_run_folder(spark, 'gl-fact')}/fact"
    store_fact(spark, main_fact(spark, folder), path, MAIN)
    return read_partition(spark, path, MAIN.carrier_code, MAIN.submission_id, 2024)


def publish_stage_views(spark: SparkSession, folder: str) -> DataFrame:
    return jobs.publish_stage_views(main_stages(spark, folder))


def earned_premium_development(spark: SparkSession, folder: str) -> DataFrame:
    feeds = [(main_feed(spark, folder), MAIN), (alt_feed(spark, folder), ALT)]
    return jobs.earned_premium_development(feeds, table(spark, folder, "eval_points"), Lookups.defaults(spark))


# --- policy terms and claim versions -------------------------------------------------------


def claims_by_policy_term(spark: SparkSession, folder: str) -> DataFrame:
    """The policy term in force at each claim's loss date: the accident for occurrence cover, the report for claims made."""
    claims = main_stages(spark, folder).policies.where("claim_id IS NOT NULL").selectExpr(
        "policy_id", "claim_id", "CASE cov WHEN 'OCC' THEN acc_date WHEN 'CM' THEN rpt_date END AS loss_date"
    )
    return terms.terms_in_force(claims, table(spark, folder, "gl_policy_terms"))


def coverage_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Periods between a policy's first and last term in which no term covered it."""
    return terms.coverage_gaps(table(spark, folder, "gl_policy_terms"))


def distinct_policies_over_time(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct policies with a term starting in any range of months, from stored monthly summaries."""
    path = f"{new_run_folder(spark, 'monthly-policies')}/summaries"
    terms.monthly_policies(table(spark, folder, "gl_policy_terms")).write.parquet(path)
    return terms.distinct_policies(spark.read.parquet(path))


def feed_corrections(spark: SparkSession, folder: str) -> DataFrame:
    """Which values of a claim version a later landing corrected."""
    return claim_versions.corrections(table(spark, folder, "gl_claim_versions"))


def reserve_losses(spark: SparkSession, folder: str) -> DataFrame:
    """Each accident year's projected final losses, from the stored triangle of yearly valuations."""
    histories = claim_versions.history(table(spark, folder, "gl_claim_versions"))
    path = f"{new_run_folder(spark, 'loss-triangle')}/triangle"
    claim_versions.incurred_triangle(histories, Lookups.defaults(spark), MAIN.eval_date.year).write.parquet(path)
    return claim_versions.ultimate_losses(spark.read.parquet(path), MAIN.eval_date.year)


# --- lookups and calendar ---------------------------------------------------------------


def load_lookups(spark: SparkSession, folder: str) -> DataFrame:
    return load_code_book(table(spark, folder, "ref_codes"))


def validate_code_book(spark: SparkSession, folder: str) -> DataFrame:
    return validate_book(table(spark, folder, "ref_codes"))


def time_spine_daily(spark: SparkSession, folder: str) -> DataFrame:
    return time_spine_for_run(table(spark, folder, "eval_points"), MAIN.eval_date)


# --- checks ------------------------------------------------------------------------------


def reconcile_premium(spark: SparkSession, folder: str) -> DataFrame:
    stages = main_stages(spark, folder)
    return reconcile_premium_check(stages.filtered, stages.fact)


def check_loss_ratio(spark: SparkSession, folder: str) -> DataFrame:
    return loss_ratio_check(main_fact(spark, folder))


def check_negative_incurred(spark: SparkSession, folder: str) -> DataFrame:
    return negative_incurred_check(main_fact(spark, folder))


def check_orphan_claims(spark: SparkSession, folder: str) -> DataFrame:
    return orphan_claims_check(main_fact(spark, folder))


def _report(df: DataFrame, checks, *cols: str) -> DataFrame:
    return evaluate_checks(df, checks).orderBy("check_no").select(*cols)


def check_staged_not_null(spark: SparkSession, folder: str) -> DataFrame:
    checks = [c for c in staged_checks([MAIN.carrier_code]) if c.name == "not_null"]
    return _report(main_checked(spark, folder), checks, "check_column", "failures", "severity", "status")


def check_fact_not_null(spark: SparkSession, folder: str) -> DataFrame:
    checks = [c for c in fact_checks() if c.name == "not_null"]
    return _report(main_checked(spark, folder), checks, "check_column", "failures", "severity", "status")


def check_intermediate_values(spark: SparkSession, folder: str) -> DataFrame:
    return _report(
        main_checked(spark, folder), gl_stage_checks(),
        F.col("table_name").alias("stage"), "check_name", "check_column", "failures", "severity", "status",
    )


def check_staged_accepted_values(spark: SparkSession, folder: str) -> DataFrame:
    checks = [c for c in staged_checks([MAIN.carrier_code]) if c.name == "accepted_values"]
    return offending_values(main_checked(spark, folder), checks).drop("table_name")


def check_fact_accepted_values(spark: SparkSession, folder: str) -> DataFrame:
    checks = [c for c in fact_checks() if c.name == "accepted_values"]
    return offending_values(main_checked(spark, folder), checks).drop("table_name")


def check_written_premium_nonnegative(spark: SparkSession, folder: str) -> DataFrame:
    return check_expression(main_stages(spark, folder).staged, "wprem >= 0")


def check_earned_not_above_written(spark: SparkSession, folder: str) -> DataFrame:
    return check_expression(main_fact(spark, folder), earned_within_written())


def run_check_suite(spark: SparkSession, folder: str) -> DataFrame:
    """Every declared check of the run, one row each."""
    return check_suite(main_checked(spark, folder), main_stages(spark, folder).filtered, default_code_book(spark), [MAIN.carrier_code])


def check_suite_by_carrier(spark: SparkSession, folder: str) -> DataFrame:
    """Every declared check for each of the two carriers; reports and failures are kept."""
    feeds = [(main_feed(spark, folder), MAIN), (alt_feed(spark, folder), ALT)]
    return jobs.check_carriers(feeds, Lookups.defaults(spark), default_code_book(spark), new_run_folder(spark, "carrier-checks"))


def store_check_failures(spark: SparkSession, folder: str) -> DataFrame:
    """Offending rows of each failing row-level check, stored one folder per check."""
    checked = main_checked(spark, folder)
    report = check_suite(checked, main_stages(spark, folder).filtered, default_code_book(spark), [MAIN.carrier_code])
    path = f"{new_run_folder(spark, 'check-failures')}/rows"
    return jobs.store_check_failures(checked, [MAIN.carrier_code], report, path)


# --- metrics ---------------------------------------------------------------------------------


def metrics_overall(spark: SparkSession, folder: str) -> DataFrame:
    return metrics_by(main_fact(spark, folder))


def metrics_cube(spark: SparkSession, folder: str) -> DataFrame:
    """All thirteen metrics by state, subline and policy size band, with every subtotal and the total."""
    return cube_metrics(main_fact(spark, folder), ["st", "sub", "policy_size_band"])


def premium_by_subline_trigger(spark: SparkSession, folder: str) -> DataFrame:
    return metrics_by(main_fact(spark, folder), ["sub", "cov"],
                      ["transaction_count", "written_premium", "earned_premium"])


def metrics_by_subline_trigger(spark: SparkSession, folder: str) -> DataFrame:
    return metrics_by(main_fact(spark, folder), ["sub", "cov"])


def metrics_by_state(spark: SparkSession, folder: str) -> DataFrame:
    return metrics_by(main_fact(spark, folder), ["st"])


def metrics_by_policy_size_band(spark: SparkSession, folder: str) -> DataFrame:
    return metrics_by(main_fact(spark, folder), ["policy_size_band"])


def metrics_by_class(spark: SparkSession, folder: str) -> DataFrame:
    return metrics_by(main_fact(spark, folder), ["class"])


def metrics_by_size_of_loss(spark: SparkSession, folder: str) -> DataFrame:
    return metrics_by(main_fact(spark, folder), ["sol"])


def metrics_by_claim_status(spark: SparkSession, folder: str) -> DataFrame:
    return metrics_by(main_fact(spark, folder), ["claim_status"])


def metrics_by_carrier(spark: SparkSession, folder: str) -> DataFrame:
    return metrics_by(union_fact(spark, folder), ["carrier_code"])


def metrics_by_submission(spark: SparkSession, folder: str) -> DataFrame:
    return metrics_by(main_fact(spark, folder), ["carrier_code", "submission_id"])


def metrics_by_policy(spark: SparkSession, folder: str) -> DataFrame:
    return metrics_by(main_fact(spark, folder), ["policy_id"])


def metrics_by_claim(spark: SparkSession, folder: str) -> DataFrame:
    return metrics_by(main_fact(spark, folder), ["claim_id"])


def metrics_by_location(spark: SparkSession, folder: str) -> DataFrame:
    return metrics_by(sites_fact(spark, folder), ["location_id"])


def metrics_by_claimant(spark: SparkSession, folder: str) -> DataFrame:
    return metrics_by(sites_fact(spark, folder), ["claimant_id"])


def metrics_by_eval_date(spark: SparkSession, folder: str) -> DataFrame:
    return metrics_by(main_fact(spark, folder), ["eval_date"])


def metrics_by_effective_day(spark: SparkSession, folder: str) -> DataFrame:
    return metrics_by(main_fact(spark, folder), ["policy_eff_date"])


def metrics_by_effective_month(spark: SparkSession, folder: str) -> DataFrame:
    return metrics_by(main_fact(spark, folder), [period("policy_eff_date", "month").alias("eff_month")])


def metrics_by_effective_year(spark: SparkSession, folder: str) -> DataFrame:
    return metrics_by(main_fact(spark, folder), [period("policy_eff_date", "year").alias("eff_year_start")])


def metrics_by_expiry_quarter(spark: SparkSession, folder: str) -> DataFrame:
    return metrics_by(main_fact(spark, folder), [period("policy_exp_date", "quarter").alias("exp_quarter")])


def metrics_by_status_week(spark: SparkSession, folder: str) -> DataFrame:
    return metrics_by(main_fact(spark, folder), [period("status_date", "week").alias("status_week")])


def claim_metrics_by_subline(spark: SparkSession, folder: str) -> DataFrame:
    return metrics_by(main_fact(spark, folder), ["sub"], where=F.col("claim_id").isNotNull())


def metrics_by_territory(spark: SparkSession, folder: str) -> DataFrame:
    """All thirteen metrics by territory (first three ZIP digits); NULL ZIPs form one group."""
    return metrics_by(main_fact(spark, folder), ["terr"])


def claim_metrics_by_accident_year(spark: SparkSession, folder: str) -> DataFrame:
    """All thirteen metrics over claim rows by accident year, the axis of an accident-year view."""
    return metrics_by(main_fact(spark, folder), ["acc_year"], where=F.col("claim_id").isNotNull())


def loss_ratio_by_subline(spark: SparkSession, folder: str) -> DataFrame:
    """Incurred indemnity over earned premium by subline and trigger (NULL without premium)."""
    totals = main_fact(spark, folder).groupBy("sub", "cov").agg(
        F.coalesce(F.sum("prem"), F.lit(0)).cast("decimal(38,3)").alias("total_prem"),
        F.coalesce(F.sum("tl_inc_indem"), F.lit(0)).cast("bigint").alias("total_inc"),
    )
    ratio = F.when(F.col("total_prem") > 0, F.col("total_inc").cast("double") / F.col("total_prem").cast("double"))
    return totals.withColumn("loss_ratio", ratio)


def metrics_on_calendar_daily(spark: SparkSession, folder: str) -> DataFrame:
    spine = time_spine_for_run(table(spark, folder, "eval_points"), MAIN.eval_date)
    return metrics_on_spine(main_fact(spark, folder), spine, "policy_eff_date", "day", ALL_METRICS, "date_day")


def metrics_on_calendar_monthly(spark: SparkSession, folder: str) -> DataFrame:
    spine = time_spine_for_run(table(spark, folder, "eval_points"), MAIN.eval_date)
    return metrics_on_spine(main_fact(spark, folder), spine, "policy_eff_date", "month", ALL_METRICS, "period_month")
