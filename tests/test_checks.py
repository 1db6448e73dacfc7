"""Checks pass and fail on purpose at their boundaries."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from casualty.operators.calendar import time_spine, time_spine_for_run
from casualty.operators.checks import (
    check_accepted_values,
    check_loss_ratio,
    check_negative_incurred,
    check_not_null,
    check_orphan_claims,
    check_unique,
    reconcile_premium,
)
from casualty.plans import queries
from casualty.sources.lookups import Lookups, load_lookups, validate_code_book


def test_reconciliation_tolerance(spark):
    def run(src, mart):
        a = spark.createDataFrame([(src,)], "wprem bigint")
        b = spark.createDataFrame([(mart,)], "wprem bigint")
        return reconcile_premium(a, b).collect()

    assert run(1000, 999)[0].failure_reason == "WPREM_RECONCILIATION_FAILED"
    assert run(10000, 9991) == []
    assert run(0, 5) == []  # a zero source total has no ratio
    assert run(-100, 50) == []


@pytest.mark.parametrize("inc,warns", [(200, False), (2000, False), (199, True), (2001, True)])
def test_loss_ratio_bounds(spark, inc, warns):
    fact = spark.createDataFrame([(Decimal("1000.000"), inc)], "prem decimal(38,3), tl_inc_indem bigint")
    assert bool(check_loss_ratio(fact).collect()) == warns


def test_loss_ratio_needs_premium(spark):
    fact = spark.createDataFrame([(Decimal("0.000"), 5)], "prem decimal(38,3), tl_inc_indem bigint")
    assert check_loss_ratio(fact).collect() == []


@pytest.mark.parametrize("claims,warns", [(20, False), (19, True)])
def test_negative_share(spark, claims, warns):
    rows = [("C0", -1)] + [(f"C{i}", 10) for i in range(1, claims)] + [(None, -5)]
    fact = spark.createDataFrame(rows, "claim_id string, tl_inc_indem bigint")
    out = check_negative_incurred(fact).collect()
    assert bool(out) == warns
    if warns:
        assert out[0].neg_count == 1 and out[0].total_claims == claims


def test_row_checks(spark):
    df = spark.createDataFrame(
        [("a", None, 0, "C1"), ("a", "x", None, None), (None, "y", 5, "C2"), ("b", "y", None, "C3")],
        "code string, label string, wprem bigint, claim_id string",
    )
    assert check_not_null(df, "label").count() == 1
    assert [tuple(r) for r in check_unique(df, "code").collect()] == [("a", 2)]
    assert {tuple(r) for r in check_accepted_values(df, "label", ["x"]).collect()} == {("y", 2)}
    orphans = check_orphan_claims(df.withColumn("policy_id", df.code).withColumn("tl_inc_indem", df.wprem))
    assert sorted(r.claim_id for r in orphans.collect()) == ["C1", "C3"]


def test_code_book_validation(spark, data_dir):
    book = spark.read.parquet(str(data_dir / "sf0.001" / "ref_codes.parquet"))
    report = {(r.code_set, r.check_name): r for r in validate_code_book(book).collect()}
    assert len(report) == 19
    assert report[("asl_subline", "unique_code")].failures == 1
    assert report[("asl_subline", "accepted_label")].failures == 1
    assert report[("asl_coverage", "not_null_code")].failures == 1
    assert report[("loss_size", "not_null_band_min")].failures == 1
    assert report[("claim_status", "not_null_label")].status == "error"
    assert report[("asl_coverage", "accepted_label")].status == "pass"


def test_valid_sets_replace_defaults(spark):
    # A made-up code book: a valid status set and a broken subline set.
    book = spark.createDataFrame(
        [("claim_status", "OPEN", "O", None, None), ("claim_status", "SHUT", "C", None, None),
         ("asl_subline", "171", "GL-XX", None, None)],
        "code_set string, code string, label string, band_min bigint, band_max bigint",
    )
    rows = load_lookups(book).collect()
    statuses = {(r.code, r.label) for r in rows if r.code_set == "claim_status"}
    assert statuses == {("OPEN", "O"), ("SHUT", "C")}
    sublines = {(r.code, r.label) for r in rows if r.code_set == "asl_subline"}
    assert ("171", "GL-PO") in sublines and len(sublines) == 4
    lookups = Lookups.from_validated(book)
    assert lookups.rows is not None and ("claim_status", "SHUT", "C", None, None) in lookups.rows


def test_calendar(spark, data_dir):
    spine = time_spine(spark, dt.date(2001, 6, 30)).collect()
    assert len(spine) == 577
    assert spine[0].date_day == dt.date(2000, 1, 1) and spine[-1].date_day == dt.date(2001, 7, 30)
    points = spark.read.parquet(str(data_dir / "sf0.001" / "eval_points.parquet"))
    assert time_spine_for_run(points, dt.date(2025, 12, 31)).count() == 3684
    with pytest.raises(Exception):
        time_spine_for_run(points, dt.date(2025, 12, 30)).collect()


def test_suite_reports_every_declared_check(spark, data_dir):
    report = queries.run_check_suite(spark, str(data_dir / "sf0.001")).collect()
    assert len(report) == 68
    assert len({(r.table_name, r.check_name, r.check_column) for r in report}) == 68
    by_kind = {}
    for r in report:
        by_kind.setdefault(r.check_name, set()).add(r.status == "pass")
    # Not-null and accepted-value checks both pass and fail on this dirty feed;
    # it carries negative premium, so both premium expressions fail.
    for kind in ("not_null", "accepted_values"):
        assert by_kind[kind] == {True, False}, kind
    assert by_kind["expression"] == {False}
    assert {r.severity for r in report} == {"error", "warn"}


def test_run_checks_over_several_tables(spark):
    from casualty.operators.checks import accepted_values, not_null, run_checks, unique

    a = spark.createDataFrame([("x", 1), ("x", None), ("y", 3)], "code string, n int")
    b = spark.createDataFrame([("p",), ("q",), (None,)], "label string")
    report = run_checks(
        {"a": a, "b": b},
        [unique("a", "code"), not_null("a", "n", severity="warn"), accepted_values("b", "label", ["p"])],
    )
    got = {(r.table_name, r.check_name, r.check_column): (r.failures, r.status) for r in report.collect()}
    assert got == {
        ("a", "unique", "code"): (1, "error"),
        ("a", "not_null", "n"): (1, "warn"),
        ("b", "accepted_values", "label"): (1, "error"),
    }


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_suite_agrees_with_single_checks(spark, data_dir, folder):
    path = str(data_dir / folder)
    report = {r.check_name: r for r in queries.run_check_suite(spark, path).collect() if r.table_name == "fact"}
    assert report["loss_ratio_in_bounds"].failures == len(queries.check_loss_ratio(spark, path).collect())
    assert report["negative_incurred_share"].failures == len(queries.check_negative_incurred(spark, path).collect())
    assert report["premium_reconciliation"].failures == len(queries.reconcile_premium(spark, path).collect())
    assert report["orphan_claims"].failures == queries.check_orphan_claims(spark, path).count()


def test_suite_rows_equal_the_single_check_queries(spark, data_dir):
    path = str(data_dir / "odd")
    suite = {(r.table_name, r.check_name, r.check_column): r.failures
             for r in queries.run_check_suite(spark, path).collect()}
    for r in queries.check_staged_not_null(spark, path).collect():
        assert suite[("staged", "not_null", r.check_column)] == r.failures
    for r in queries.check_fact_not_null(spark, path).collect():
        assert suite[("fact", "not_null", r.check_column)] == r.failures
    for r in queries.check_intermediate_values(spark, path).collect():
        assert suite[(r.stage, r.check_name, r.check_column)] == r.failures
    listed = {}
    for r in queries.check_staged_accepted_values(spark, path).collect():
        listed[("staged", r.check_column)] = listed.get(("staged", r.check_column), 0) + 1
    for r in queries.check_fact_accepted_values(spark, path).collect():
        listed[("fact", r.check_column)] = listed.get(("fact", r.check_column), 0) + 1
    for (table, name, column), failures in suite.items():
        if name == "accepted_values" and table in ("staged", "fact"):
            assert failures == listed.get((table, column), 0), (table, column)
    negative = queries.check_written_premium_nonnegative(spark, path).count()
    assert suite[("staged", "expression", "wprem")] == negative
    above = queries.check_earned_not_above_written(spark, path).count()
    assert suite[("fact", "expression", "prem")] == above
