"""Plan shape: the fact build reads the feed once, prunes columns and never shuffles."""

from __future__ import annotations

from casualty.plans import queries
from casualty.schemas import PERSONAL_COLUMNS


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_fact_build_has_no_exchange_or_python(spark, data_dir):
    text = plan_text(queries.main_fact(spark, str(data_dir / "sf0.001")))
    assert "Exchange" not in text
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text
    assert "NestedLoopJoin" not in text and "BroadcastHashJoin" not in text


def test_personal_columns_never_read(spark, data_dir):
    fact = queries.main_fact(spark, str(data_dir / "sf0.001"))
    text = plan_text(fact)
    read_schema = text[text.index("ReadSchema"):].split("\n")[0]
    for personal in (*PERSONAL_COLUMNS, "ern_prem"):
        assert personal not in read_schema


def test_check_suite_scans_feed_once_beside_the_premium_total(spark, data_dir):
    report = queries.run_check_suite(spark, str(data_dir / "sf0.001"))
    report.collect()
    final = report._jdf.queryExecution().executedPlan().toString()
    # Adaptive execution may reuse the exchange; count distinct feed scans in the final plan.
    assert final.split("== Initial Plan ==")[0].count("FileScan parquet") == 2


def test_metrics_aggregate_partially_before_shuffle(spark, data_dir):
    df = queries.metrics_by_policy(spark, str(data_dir / "sf0.001"))
    text = plan_text(df)
    assert text.count("HashAggregate") >= 2
    assert text.count("Exchange hashpartitioning") == 1


def test_gl_filter_reaches_the_scan(spark, data_dir):
    fact = queries.main_fact(spark, str(data_dir / "sf0.001"))
    text = plan_text(fact)
    assert "PushedFilters: [In(asl" in text or "In(asl," in text


def test_premium_development_reads_each_feed_once(spark, data_dir):
    plan = plan_text(queries.earned_premium_development(spark, str(data_dir / "sf0.001")))
    assert plan.count("FileScan parquet") == 2 and "Join" not in plan
