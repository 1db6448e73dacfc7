"""Composed jobs: build and store a run's fact, maintain submissions, publish
stage views, store check failures and track earned premium development."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casualty.config import GL_ASL_CODES, RunConfig
from casualty.functions.money import earned_premium
from casualty.operators.calendar import time_spine_for_run
from casualty.operators.enrich import add_coverage, add_subline, filter_gl_lines, raw_gl_lines
from casualty.operators.fact import Stages, checked_frame, stages_from_staged
from casualty.operators.standardize import stage_feed
from casualty.plans.suite import LOSS_RATIO, NEGATIVE_SHARE, ORPHANS, RECONCILIATION, declared_row_checks, run_check_suite
from casualty.sources.literals import literal_table
from casualty.sources.lookups import Lookups
from casualty.sources.tables import materialize, read_fact, store_calendar, store_fact


PUBLISHED_TABLE = "fct_gl_transactions"


@dataclass(frozen=True)
class FactRun:
    """Outcome of one fact build: the fact, its check report, and whether it was published."""

    fact: DataFrame
    report: DataFrame
    published: bool
    failed_errors: list[str]


def build_and_store_fact(
    spark: SparkSession,
    raw: DataFrame,
    config: RunConfig,
    lookups: Lookups,
    code_book: DataFrame,
    folder: str,
    *,
    eval_points: DataFrame | None = None,
    published_table: str = PUBLISHED_TABLE,
) -> FactRun:
    """Build a carrier's GL fact as of its evaluation date, store it, check it and publish it.

    ``folder`` holds the tables of all runs: ``built`` (every fact, also one
    that fails checks), ``reports`` (the outcome of each check), ``calendar``
    and ``published``. A run replaces what the same submission stored before.
    The fact reaches ``published_table`` only when no error-severity check
    failed; otherwise what was published stays.
    """
    staged = stage_feed(raw, config)
    fact = stages_from_staged(staged, lookups).fact
    store_fact(spark, fact, f"{folder}/built", config)
    rows = run_check_suite(checked_frame(staged, lookups), filter_gl_lines(staged), code_book, [config.carrier_code]).collect()
    report = literal_table(
        spark, [tuple(r) for r in rows],
        "table_name string, check_name string, check_column string, severity string, failures bigint, "
        "status string",
    )
    run = {"carrier_code": F.lit(config.carrier_code), "submission_id": F.lit(config.submission_id)}
    report.withColumns(run).coalesce(1).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*run).parquet(f"{folder}/reports")
    if eval_points is not None:
        store_calendar(time_spine_for_run(eval_points, config.eval_date), f"{folder}/calendar", config.eval_date)
    failed = [
        f"{r.table_name}.{r.check_name}({r.check_column})" for r in rows
        if r.severity == "error" and r.failures > 0
    ]
    if not failed:
        store_fact(spark, read_fact(spark, f"{folder}/built"), f"{folder}/published", config, table=published_table)
    return FactRun(fact, report, not failed, failed)


def upsert_submission(spark: SparkSession, raw: DataFrame, config: RunConfig, lookups: Lookups,
                      fact_path: str) -> None:
    """Write one run into a fact table that holds many submissions.

    Only this carrier and submission's partitions are replaced; a rerun of
    the same submission leaves the table as the first run did.
    """
    fact = stages_from_staged(stage_feed(raw, config), lookups).fact
    store_fact(spark, fact, fact_path, config)


def publish_stage_views(stages: Stages) -> DataFrame:
    """Register the six stages as temporary views and report their row counts.

    The views stay lazy: a query of a view runs the chain up to that stage.
    When the enrichments provably keep rows one for one (every lookup applied
    as an expression), the counts come from one pass over the staged view:
    all rows, and its GL rows for the five GL stages. Otherwise each view is
    counted by its own query.
    """
    spark = stages.staged.sparkSession
    views = stages.views()
    for name, frame in views.items():
        frame.createOrReplaceTempView(name)
    names = list(views)
    if stages.keeps_rows:
        gl = ", ".join(f"'{code}'" for code in GL_ASL_CODES)
        counts = spark.sql(
            f"SELECT count(*) AS staged, count_if(asl_normalized IN ({gl})) AS gl FROM {names[0]}"
        )
        entries = [f"named_struct('view_name', '{names[0]}', 'row_count', staged)"] + [
            f"named_struct('view_name', '{n}', 'row_count', gl)" for n in names[1:]
        ]
        return counts.selectExpr(f"inline(array({', '.join(entries)}))")
    out = None
    for name in names:
        one = spark.sql(f"SELECT '{name}' AS view_name, count(*) AS row_count FROM {name}")
        out = one if out is None else out.unionByName(one)
    return out


def store_check_failures(checked: DataFrame, carriers: Sequence[str], report: DataFrame, path: str) -> DataFrame:
    """Store what each failing check found, one folder per check.

    For checks on rows, ``path``/rows/check=<table.check.column> holds the
    offending rows, written in one pass over ``checked``. Checks on totals or
    on the code book have no offending rows in it; ``path``/results/check=<...>
    holds their report row. Returns the stored checks with their row counts.
    """
    spark = checked.sparkSession
    checks = {f"{c.table}.{c.name}.{c.column or 'row'}": c for c in declared_row_checks(carriers)}
    failed = report.where("failures > 0").withColumn("check", F.expr("concat_ws('.', table_name, check_name, coalesce(check_column, 'row'))"))
    names = {r["check"] for r in failed.select("check").collect()}
    counts = literal_table(spark, [], "check string, rows_stored bigint")
    if chosen := {n: c for n, c in checks.items() if n in names}:
        tags = ", ".join(f"CASE WHEN {c.condition()} THEN '{n}' END" for n, c in chosen.items())
        rows = checked.withColumn("check", F.expr(f"explode(array_compact(array({tags})))"))
        rows.write.mode("append").partitionBy("check").parquet(f"{path}/rows")
        counts = counts.unionByName(spark.read.parquet(f"{path}/rows").groupBy("check").agg(F.count("*").alias("rows_stored")))
    if names - set(checks):
        results = failed.where(~F.col("check").isin(*checks))
        results.write.mode("append").partitionBy("check").parquet(f"{path}/results")
        counts = counts.unionByName(spark.read.parquet(f"{path}/results").groupBy("check").agg(F.count("*").alias("rows_stored")))
    return counts


#: Checks on the whole fact -> the names of the single checks that return their rows.
_SINGLE_CHECKS = {
    RECONCILIATION[0]: "reconcile_premium",
    LOSS_RATIO[0]: "check_loss_ratio",
    NEGATIVE_SHARE[0]: "check_negative_incurred",
    ORPHANS[0]: "check_orphan_claims",
}


def check_carriers(
    feeds: Sequence[tuple[DataFrame, RunConfig]], lookups: Lookups, code_book: DataFrame, folder: str
) -> DataFrame:
    """Run the declared suite on each carrier's rows alone, and keep reports and failures for review.

    ``folder``/reports holds one row per carrier and check, also when checks
    fail; ``folder``/failures/<carrier> what each failing check found.
    Returns the report.
    """
    spark = code_book.sparkSession
    carriers = sorted({config.carrier_code for _, config in feeds})
    for raw, config in feeds:
        staged = stage_feed(raw, config)
        checked = checked_frame(staged, lookups)
        report = materialize(run_check_suite(checked, filter_gl_lines(staged), code_book, carriers), "check-report")
        store_check_failures(checked, carriers, report, f"{folder}/failures/{config.carrier_code}")
        on_lookups = F.col("table_name").startswith("lookup:")
        on_fact = F.col("check_name").isin(*_SINGLE_CHECKS)
        report.coalesce(1).select(
            F.lit(config.carrier_code).alias("carrier_code"),
            F.when(on_lookups, "lookups").otherwise(F.col("table_name")).alias("stage"),
            F.expr(f"CASE check_name {' '.join(f"WHEN '{a}' THEN '{b}'" for a, b in _SINGLE_CHECKS.items())} ELSE check_name END").alias("check_name"),
            F.when(on_lookups, F.substring_index("table_name", ":", -1)).when(on_fact, "").otherwise(F.col("check_column")).alias("check_column"),
            "failures", "severity", "status",
        ).write.mode("append").parquet(f"{folder}/reports")
    return spark.read.parquet(f"{folder}/reports")


def earned_premium_development(
    feeds: Sequence[tuple[DataFrame, RunConfig]],
    eval_points: DataFrame,
    lookups: Lookups,
) -> DataFrame:
    """Written and earned premium by subline and trigger at every submitted evaluation date.

    Equal to building each carrier's fact at each of its evaluation dates and
    summing, without doing so. The dates are few, so they are part of the plan,
    and each feed is read once. Every row has an entry

    * without date, for what does not depend on it: counts and written premium;
    * for each evaluation date within its term, with the premium earned by then;
    * for the first evaluation date on which it is fully earned, with its
      written premium, which then counts at every later date too.

    All entries are summed by subline, trigger and date before the shuffle.
    """
    keys = ["carrier_code", "sub", "cov"]
    days: dict[str, list[str]] = {}
    for r in eval_points.select("carrier_code", "eval_date").distinct().orderBy("eval_date").collect():  # a row for each submission
        days.setdefault(r.carrier_code, []).append(f"DATE '{r.eval_date}'")
    parts = []
    for raw, cfg in feeds:
        gl = add_coverage(add_subline(filter_gl_lines(stage_feed(raw_gl_lines(raw), cfg)), lookups), lookups)
        earns = "wprem IS NOT NULL AND policy_eff_date IS NOT NULL AND policy_exp_date IS NOT NULL"
        rows = gl.selectExpr(
            *keys, "wprem", "policy_eff_date", "policy_exp_date",
            f"CASE WHEN {earns} THEN date_add(policy_eff_date, greatest(1, datediff(policy_exp_date, policy_eff_date))) END AS full_from",
            f"CAST(array({', '.join(days.get(cfg.carrier_code, []))}) AS ARRAY<DATE>) AS days",
        )
        dates = (
            "concat(array(CAST(NULL AS DATE)), coalesce(filter(days, d -> d > policy_eff_date AND d < full_from), array()), "
            "array_compact(array(array_min(filter(days, d -> d >= full_from)))))"
        )
        parts.append(rows.withColumn("day", F.explode(F.expr(dates))))
    earned = earned_premium("wprem", "policy_eff_date", "policy_exp_date", "day")
    sums = reduce(DataFrame.unionByName, parts).groupBy(*keys, "days", "day").agg(
        F.count("*").alias("rows"), F.sum("wprem").alias("written"), F.count("full_from").alias("earning"),
        F.sum(F.when(F.col("day") < F.col("full_from"), earned)).alias("partly"),
        F.sum(F.when(F.col("day") >= F.col("full_from"), F.col("wprem"))).alias("fully"),
    )
    # from here on there is at most a row for each subline, trigger and date
    total = lambda c: F.max(F.when(F.col("day").isNull(), F.col(c))).cast("bigint")
    amounts = F.collect_list(F.when(F.col("day").isNotNull(), F.struct("day", "partly", "fully")))
    groups = sums.groupBy(*keys, "days").agg(
        total("rows").alias("transaction_count"), total("written").alias("written_premium"), total("earning").alias("earning"), amounts.alias("amounts")
    )
    known = "CASE WHEN a.day = eval_date THEN coalesce(a.partly, 0) ELSE 0 END + CASE WHEN a.day <= eval_date THEN coalesce(a.fully, 0) ELSE 0 END"
    summed = f"aggregate(amounts, CAST(0 AS DECIMAL(38,3)), (s, a) -> CAST(s + {known} AS DECIMAL(38,3)))"
    return groups.withColumn("eval_date", F.explode("days")).selectExpr(
        "carrier_code", "eval_date", "sub", "cov", "transaction_count", "written_premium", f"CASE WHEN earning > 0 THEN {summed} END AS earned_premium"
    )
