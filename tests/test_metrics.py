"""Metric laws, and exact properties of earned premium and date parsing."""

from __future__ import annotations

import datetime as dt
from decimal import ROUND_HALF_UP, Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from casualty.functions.dates import LOSS_DATE_LAYOUTS, POLICY_DATE_LAYOUTS, parse_mixed_date
from casualty.functions.metrics import ALL_METRICS
from casualty.functions.money import earned_premium
from casualty.operators.metrics import metrics_by, metrics_over_time
from casualty.plans import queries


@pytest.fixture(scope="module")
def fact(spark, data_dir):
    return queries.main_fact(spark, str(data_dir / "odd")).cache()


def _totals(df):
    row = df.agg(*[F.sum(m).alias(m) for m in ALL_METRICS]).collect()[0]
    return row.asDict()


@pytest.mark.parametrize("by", [["sub", "cov"], ["st"], ["policy_id"], ["claim_id"], ["sol"], ["class"]])
def test_groups_add_up_to_overall(fact, by):
    overall = metrics_by(fact).collect()[0].asDict()
    assert _totals(metrics_by(fact, by)) == overall


@pytest.mark.parametrize("axis,grain", [("eval_date", "day"), ("policy_eff_date", "month"),
                                        ("policy_exp_date", "quarter"), ("status_date", "week"),
                                        ("policy_eff_date", "year")])
def test_periods_add_up_to_overall(fact, axis, grain):
    overall = metrics_by(fact).collect()[0].asDict()
    by_period = metrics_over_time(fact, axis, grain)
    assert _totals(by_period) == overall
    name = axis if grain == "day" else f"{axis}_{grain}"
    starts = [r[0] for r in by_period.select(name).where(F.col(name).isNotNull()).collect()]
    if grain == "week":
        assert all(d.weekday() == 0 for d in starts)
    if grain in ("month", "quarter", "year"):
        assert all(d.day == 1 for d in starts)


def test_sums_over_only_nulls_are_null(fact):
    row = metrics_by(fact).collect()[0]
    assert row.exposure is None and row.total_paid_ulae is None
    assert row.transaction_count == fact.count()


def _exact_prem(w, eff, exp, at):
    term = max(1, (exp - eff).days)
    elapsed = max(0, (at - eff).days)
    value = (Decimal(abs(w)) * min(elapsed, term) / term).quantize(Decimal("0.001"), ROUND_HALF_UP)
    return value if w >= 0 else -value


dates = st.dates(min_value=dt.date(1990, 1, 1), max_value=dt.date(2040, 12, 31))
policies = st.lists(
    st.tuples(st.integers(min_value=-10**13, max_value=10**13), dates, dates), min_size=50, max_size=200
)


@settings(max_examples=4, deadline=None)
@given(policies, dates)
def test_earned_premium_is_exact(spark, rows, at):
    df = spark.createDataFrame(rows, "w bigint, eff date, exp date")
    got = [r.p for r in df.select(earned_premium("w", "eff", "exp", at).alias("p")).collect()]
    assert got == [_exact_prem(w, eff, exp, at) for w, eff, exp in rows]


def _text_forms(d: dt.date) -> list[str]:
    return [f"{d:%m/%d/%Y}", f"{d.month}/{d.day}/{d.year}", f"{d:%m-%d-%Y}", f"{d:%Y-%m-%d}", f"{d:%Y%m%d}",
            f"  {d:%Y-%m-%d} ", f"{d.day}-{d:%b}-{d.year}", f"{d.day}-{d:%b}-{d.year}".upper()]


@settings(max_examples=3, deadline=None)
@given(st.lists(dates, min_size=20, max_size=60))
def test_date_forms_parse_to_the_same_day(spark, days):
    texts = [(t, d) for d in days for t in _text_forms(d)]
    # Text in no accepted form, made up for the test.
    texts += [("02/30/2024", None), ("2024/01/05", None), ("n/a", None), ("", None), ("1/2/24", None)]
    df = spark.createDataFrame([(t,) for t, _ in texts], "t string")
    policy = [r.p for r in df.select(parse_mixed_date("t", POLICY_DATE_LAYOUTS).alias("p")).collect()]
    loss = [r.p for r in df.select(parse_mixed_date("t", LOSS_DATE_LAYOUTS).alias("p")).collect()]
    for (text, day), p, q in zip(texts, policy, loss):
        stripped = text.strip()
        is_mon = any(c.isalpha() for c in stripped)
        is_mdy_dash = stripped.count("-") == 2 and len(stripped.split("-")[0]) <= 2 and not is_mon
        is_compact = stripped.isdigit()
        assert p == (None if is_mon else day), text
        assert q == (None if (is_mdy_dash or is_compact) else day), text
