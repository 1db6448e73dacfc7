"""Composed jobs: the checked build-and-store, stage views and stored check failures."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from casualty.config import RunConfig
from casualty.operators.fact import build_stages
from casualty.plans import jobs
from casualty.plans.suite import run_check_suite
from casualty.sources.lookups import Lookups, default_code_book
from casualty.sources.tables import new_run_folder, read_fact
from tests.compare import differences
from tests.feeds import CLAIM, POLICY, raw_feed, variant


def _points(spark):
    return spark.createDataFrame([(dt.date(2025, 12, 31), "CARRIER_B", "Q4-2025")],
                                 "eval_date date, carrier_code string, run_label string")


def test_clean_feed_is_checked_and_stored(spark):
    raw = raw_feed(spark, [variant(POLICY), variant(CLAIM), variant(CLAIM, claim_nbr="C2", pol_nbr="P2")])
    out = new_run_folder(spark, "test-build")
    run = jobs.build_and_store_fact(
        spark, raw, RunConfig(), Lookups.defaults(spark), default_code_book(spark), out,
        eval_points=_points(spark), published_table="published_clean",
    )
    assert run.published and run.failed_errors == []
    assert run.report.count() == 68
    stored = [tuple(r) for r in read_fact(spark, f"{out}/published").collect()]
    assert not differences(stored, [tuple(r) for r in run.fact.collect()])
    assert spark.read.parquet(f"{out}/calendar").count() == 3684


def test_error_checks_block_publishing_only(spark):
    # Negative written premium breaks the fact's earned-versus-written error check.
    raw = raw_feed(spark, [variant(POLICY, wrt_prem=-1000, eff_dt="2024-01-01", exp_dt="2025-01-01")])
    out = new_run_folder(spark, "test-build")
    run = jobs.build_and_store_fact(
        spark, raw, RunConfig(), Lookups.defaults(spark), default_code_book(spark), out,
    )
    assert not run.published
    assert "fact.expression(prem)" in run.failed_errors
    assert not os.path.exists(f"{out}/published")
    assert run.fact.count() == read_fact(spark, f"{out}/built").count() == 1
    assert spark.read.parquet(f"{out}/reports").count() == 68


def test_rows_doubled_by_an_overlapping_band_are_not_published(spark):
    book = default_code_book(spark)
    first = book.where("code_set = 'policy_size' AND band_min IS NOT NULL").orderBy("band_min").limit(1)
    wide = book.join(first.select("code"), "code", "left_anti").unionByName(first.withColumn("band_max", F.lit(None).cast("long")))
    raw = raw_feed(spark, [variant(POLICY, wrt_prem=50_000), variant(CLAIM, wrt_prem=60_000)])
    out = new_run_folder(spark, "test-build")
    run = jobs.build_and_store_fact(spark, raw, RunConfig(), Lookups(wide, wide.count()), wide, out)
    assert run.fact.count() > 2
    assert any("premium_reconciliation" in f for f in run.failed_errors) and not run.published


def test_stage_views_are_queryable(spark, data_dir):
    from casualty.sources.feed import read_feed

    raw = read_feed(spark, str(data_dir / "sf0.001" / "gl_feed.parquet"))
    report = {r.view_name: r.row_count for r in jobs.publish_stage_views(build_stages(raw, RunConfig(),
                                                                               Lookups.defaults(spark))).collect()}
    assert report["stg_transactions"] == raw.count()
    assert len(set(v for k, v in report.items() if k != "stg_transactions")) == 1
    assert spark.sql("SELECT count(*) FROM int_gl_qc_flags WHERE qc_flag IS NOT NULL").collect()[0][0] > 0


def test_stage_view_counts_agree_both_ways(spark, data_dir):
    from casualty.sources.feed import read_feed

    raw = read_feed(spark, str(data_dir / "odd" / "gl_feed.parquet"))
    inline = build_stages(raw, RunConfig(), Lookups.defaults(spark))
    joined = build_stages(raw, RunConfig(), Lookups(default_code_book(spark), 27))
    assert inline.keeps_rows and not joined.keeps_rows
    one_pass = {r.view_name: r.row_count for r in jobs.publish_stage_views(inline).collect()}
    per_view = {r.view_name: r.row_count for r in jobs.publish_stage_views(joined).collect()}
    assert one_pass == per_view and len(one_pass) == 6
