"""The stored fact: per-submission replacement, idempotent reruns, partition reads."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from casualty.config import RunConfig
from casualty.operators.fact import build_stages
from casualty.sources.feed import read_feed
from casualty.sources.lookups import Lookups
from casualty.sources.tables import new_run_folder, read_fact, read_fact_partition, store_fact
from tests.compare import differences


def _fact(spark, data_dir, config):
    raw = read_feed(spark, str(data_dir / "sf0.001" / "gl_feed.parquet"))
    return build_stages(raw, config, Lookups.defaults(spark)).fact


def test_rerun_replaces_only_its_submission(spark, data_dir):
    path = f"{new_run_folder(spark, 'test-fact')}/fact"
    first = RunConfig()
    later = first.as_of(dt.date(2026, 3, 31))
    a, b = _fact(spark, data_dir, first), _fact(spark, data_dir, later)
    store_fact(spark, a, path, first)
    store_fact(spark, b, path, later)
    store_fact(spark, a, path, first)
    stored = read_fact(spark, path)
    assert stored.columns == a.columns
    expected = [tuple(r) for r in a.unionByName(b).collect()]
    assert not differences([tuple(r) for r in stored.collect()], expected)


def test_rerun_drops_years_no_longer_present(spark, data_dir):
    path = f"{new_run_folder(spark, 'test-fact')}/fact"
    config = RunConfig()
    fact = _fact(spark, data_dir, config)
    store_fact(spark, fact, path, config)
    # The table's own overwrite mode holds whatever the session says.
    previous = spark.conf.get("spark.sql.sources.partitionOverwriteMode")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        store_fact(spark, fact.where(F.col("year") == 2024), path, config)
    finally:
        spark.conf.set("spark.sql.sources.partitionOverwriteMode", previous)
    years = {r.year for r in read_fact(spark, path).select("year").distinct().collect()}
    assert years == {2024}


def test_partition_read(spark, data_dir):
    path = f"{new_run_folder(spark, 'test-fact')}/fact"
    config = RunConfig()
    fact = _fact(spark, data_dir, config)
    store_fact(spark, fact, path, config)
    part = read_fact_partition(spark, path, config.carrier_code, config.submission_id, 2024)
    plan = part._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "year" in plan
    assert part.columns == fact.columns
    assert not differences([tuple(r) for r in part.collect()],
                           [tuple(r) for r in fact.where(F.col("year") == 2024).collect()])


def test_failed_rerun_leaves_the_stored_rows(spark, data_dir):
    path = f"{new_run_folder(spark, 'test-fact')}/fact"
    config = RunConfig()
    fact = _fact(spark, data_dir, config)
    store_fact(spark, fact, path, config)
    failing = fact.withColumn("top", F.raise_error(F.lit("made-up failure of this test")).cast("string"))
    with pytest.raises(Exception, match="made-up failure"):
        store_fact(spark, failing, path, config)
    assert read_fact(spark, path).count() == fact.count()


def test_named_table_follows_its_folder(spark, data_dir):
    config = RunConfig()
    fact = _fact(spark, data_dir, config)
    first, second = (f"{new_run_folder(spark, 'test-fact')}/fact" for _ in range(2))
    store_fact(spark, fact, first, config, table="moved_fact")
    store_fact(spark, fact.where(F.col("year") == 2024), second, config, table="moved_fact")
    assert {r.year for r in spark.table("moved_fact").select("year").distinct().collect()} == {2024}
    assert read_fact(spark, second).count() == spark.table("moved_fact").count()
    assert read_fact(spark, first).count() == fact.count()
    # back to the first folder: what was stored there is listed again
    later = config.as_of("2026-03-31")
    store_fact(spark, _fact(spark, data_dir, later), first, later, table="moved_fact")
    assert spark.table("moved_fact").count() == 2 * fact.count()


def test_table_with_its_own_files_is_refused(spark, data_dir):
    spark.sql("CREATE TABLE own_files (a int) USING parquet")
    with pytest.raises(ValueError, match="own_files"):
        store_fact(spark, _fact(spark, data_dir, RunConfig()), new_run_folder(spark, "test-fact"), RunConfig(), table="own_files")
    assert spark.catalog.tableExists("own_files")
