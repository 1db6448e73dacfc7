"""Hand-computed rule cases: one small feed, each row a variant of policy P or claim K."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from casualty.config import RunConfig
from casualty.operators.fact import build_stages
from casualty.schemas import FACT_COLUMNS
from casualty.sources.lookups import Lookups
from tests.feeds import CLAIM, POLICY, raw_feed, variant

D = Decimal

# (case id, raw row changes on top of base, base, expected fact values)
CASES = [
    ("policy", {}, POLICY, {
        "submission_id": "CARRIER_B_20251231", "st": "NY", "zip_cd": "02134", "terr": "021",
        "class": "00091", "sub": "GL-PO", "cov": "OCC", "year": 2025, "qtr": 3, "top": "MONO",
        "policy_size_band": "SMALL", "prem": D("6016.438"), "tl_paid_indem": None, "sol": None,
        "qc_flag": None, "claim_id": None, "claim_status": None, "i_occs": None,
    }),
    ("claim", {}, CLAIM, {
        "tl_paid_indem": 4001, "tl_inc_indem": 5001, "sol": "2", "p_alae": 101, "i_alae": 250,
        "claim_status": "C", "status_date": dt.date(2025, 10, 2), "acc_year": 2025, "acc_qtr": 3,
        "rep_year": 2025, "rep_qtr": 4, "i_occs": 1, "p_occs": 1, "qc_flag": "STATUS_DATE_PROXY",
        "tol": "BI",
    }),
    ("fully earned", {"wrt_prem": 5000, "eff_dt": "04/28/2024", "exp_dt": "04-28-2025"}, POLICY,
     {"prem": D("5000.000"), "policy_size_band": "MICRO"}),
    ("not yet earned", {"wrt_prem": 5001, "eff_dt": "20260203", "exp_dt": "20270203"}, POLICY,
     {"prem": D("0.000"), "policy_size_band": "SMALL"}),
    ("leap term", {"wrt_prem": 36500, "eff_dt": "2025-01-01", "exp_dt": "2026-01-01"}, POLICY,
     {"prem": D("36400.000"), "policy_size_band": "MEDIUM"}),
    ("zero term at eval", {"wrt_prem": 1000, "eff_dt": "2025-12-31", "exp_dt": "2025-12-31"}, POLICY,
     {"prem": D("0.000")}),
    ("zero term before eval", {"wrt_prem": 1000, "eff_dt": "2025-12-30", "exp_dt": "2025-12-30"}, POLICY,
     {"prem": D("1000.000")}),
    ("tie rounds away", {"wrt_prem": 1, "eff_dt": "2025-12-30", "exp_dt": "2026-01-15"}, POLICY,
     {"prem": D("0.063")}),
    ("negative premium", {"wrt_prem": -1000, "eff_dt": "2024-01-01", "exp_dt": "2025-01-01"}, POLICY,
     {"prem": D("-1000.000"), "policy_size_band": None, "qc_flag": "EARNED_GT_WRITTEN"}),
    ("above top band", {"wrt_prem": 1_000_000_000}, POLICY, {"policy_size_band": None}),
    ("top band edge", {"wrt_prem": 999_999_999}, POLICY, {"policy_size_band": "JUMBO"}),
    ("impossible date", {"eff_dt": "02/30/2024"}, POLICY,
     {"prem": None, "year": None, "qc_flag": "MISSING_YEAR"}),
    ("expiry n/a", {"exp_dt": "n/a"}, POLICY, {"prem": None, "qc_flag": None}),
    ("padded dates", {"eff_dt": "  7/1/2025 ", "exp_dt": " 2026-7-1"}, POLICY, {"prem": D("6016.438")}),
    ("missing state and class", {"insrd_st": "nan", "class_cd": None}, POLICY,
     {"st": None, "class": None, "qc_flag": "MISSING_STATE;MISSING_CLASS"}),
    ("state sentinels", {"insrd_st": " None"}, POLICY, {"st": None}),
    ("bad state kept", {"insrd_st": "n.y."}, POLICY, {"st": "N.Y."}),
    ("nothing earned no class flag", {"class_cd": None, "eff_dt": "20260203", "exp_dt": "20270203"}, POLICY,
     {"qc_flag": None}),
    ("long zip and class", {"insrd_zip": 21345678, "class_cd": 123456}, POLICY,
     {"zip_cd": "21345", "class": "12345", "terr": "213"}),
    ("status without claim", {"clm_status": "OPEN", "acc_dt": "2025-06-30"}, POLICY,
     {"claim_status": "O", "qc_flag": "LOSS_BEFORE_INCEPTION", "status_date": None, "acc_year": 2025}),
    ("small paid", {"pd_indem": D("0.4"), "case_rsv": D("0"), "recovery_amt": D("0"),
                    "pd_alae": D("0"), "total_alae": D("0")}, CLAIM,
     {"tl_paid_indem": 0, "tl_inc_indem": 0, "p_occs": 1, "sol": None}),
    ("small paid and reserve", {"pd_indem": D("0.4"), "case_rsv": D("0.4"), "recovery_amt": D("0")}, CLAIM,
     {"tl_paid_indem": 0, "tl_inc_indem": 1, "sol": "1"}),
    ("no amounts", {"pd_indem": None, "case_rsv": None, "recovery_amt": None, "pd_alae": None,
                    "total_alae": None}, CLAIM,
     {"tl_paid_indem": 0, "tl_inc_indem": 0, "p_alae": 0, "i_alae": 0, "sol": None, "p_occs": None}),
    ("zero with alae", {"pd_indem": D("0"), "case_rsv": D("0"), "recovery_amt": D("0"),
                        "total_alae": D("10")}, CLAIM, {"sol": "0", "i_alae": 10}),
    ("recovery only", {"pd_indem": D("0"), "case_rsv": D("0"), "recovery_amt": D("2.5")}, CLAIM,
     {"tl_inc_indem": -3, "sol": None, "qc_flag": "NEGATIVE_INCURRED;STATUS_DATE_PROXY"}),
    ("loss before inception", {"acc_dt": "2025-06-30"}, CLAIM,
     {"qc_flag": "LOSS_BEFORE_INCEPTION;STATUS_DATE_PROXY"}),
    ("claims-made loss before inception", {"asl": D("17.2"), "acc_dt": "2025-06-30"}, CLAIM,
     {"cov": "CM", "qc_flag": "STATUS_DATE_PROXY"}),
    ("claims-made report before inception", {"asl": D("17.2"), "rpt_dt": "2025-06-30"}, CLAIM,
     {"qc_flag": "CLAIM_BEFORE_INCEPTION;STATUS_DATE_PROXY"}),
    ("zero premium claim", {"wrt_prem": 0}, CLAIM,
     {"policy_size_band": "MICRO", "qc_flag": "STATUS_DATE_PROXY;LOSS_ON_ZERO_PREM"}),
    ("pending status", {"clm_status": "PEND"}, CLAIM, {"claim_status": None}),
    ("lower-case null claim", {"claim_nbr": "null"}, POLICY,
     {"claim_id": "null", "i_occs": 1, "qc_flag": "STATUS_DATE_PROXY"}),
    ("loss date forms", {"acc_dt": "5-aug-2025", "rpt_dt": " 9/2/2025 "}, CLAIM,
     {"acc_year": 2025, "rep_qtr": 3, "status_date": dt.date(2025, 9, 2)}),
    ("unknown loss date", {"acc_dt": "UNKNOWN", "rpt_dt": ""}, CLAIM,
     {"acc_year": None, "status_date": None}),
    ("large loss", {"pd_indem": D("3000000.5"), "case_rsv": D("0"), "recovery_amt": D("0")}, CLAIM,
     {"tl_inc_indem": 3000001, "sol": "11"}),
    ("loss band edge", {"pd_indem": D("5000.4"), "case_rsv": D("0"), "recovery_amt": D("0")}, CLAIM,
     {"tl_inc_indem": 5000, "sol": "1"}),
]

DROPPED = [("other line", {"asl": D("19.2")}), ("no line", {"asl": None})]


@pytest.fixture(scope="module")
def fact_rows(spark):
    rows = [variant(base, pol_nbr=f"case-{i}", **changes) for i, (_, changes, base, _) in enumerate(CASES)]
    rows += [variant(POLICY, pol_nbr=f"dropped-{i}", **changes) for i, (_, changes) in enumerate(DROPPED)]
    fact = build_stages(raw_feed(spark, rows), RunConfig(), Lookups.defaults(spark)).fact
    return {r["policy_id"]: r.asDict() for r in fact.collect()}, fact


@pytest.mark.parametrize("index", range(len(CASES)), ids=[c[0] for c in CASES])
def test_rule_case(fact_rows, index):
    rows, _ = fact_rows
    row = rows[f"case-{index}"]
    for column, want in CASES[index][3].items():
        assert row[column] == want, f"{column}: {row[column]!r} != {want!r}"


def test_non_gl_rows_are_dropped(fact_rows):
    rows, _ = fact_rows
    assert not [k for k in rows if k.startswith("dropped-")]
    assert len(rows) == len(CASES)


def test_fact_layout(fact_rows):
    _, fact = fact_rows
    assert [(f.name, f.dataType.simpleString()) for f in fact.schema.fields] == FACT_COLUMNS
    for personal in ("insrd_name", "insrd_addr_1", "insrd_city"):
        assert personal not in fact.columns


def test_constant_placeholders(fact_rows):
    rows, _ = fact_rows
    for row in rows.values():
        assert row["exp_ind"] is False
        for column in ("location_id", "claimant_id", "mcg", "exp_base", "expo", "wexpo", "tl_paid_ulae",
                       "tl_inc_ulae"):
            assert row[column] is None


def test_two_claims_repeat_premium(spark):
    rows = [variant(CLAIM, claim_nbr="C1"), variant(CLAIM, claim_nbr="C2")]
    fact = build_stages(raw_feed(spark, rows), RunConfig(), Lookups.defaults(spark)).fact
    total = fact.agg({"wprem": "sum"}).collect()[0][0]
    assert fact.count() == 2 and total == 24000


def test_later_evaluation_changes_only_premium(spark):
    rows = [variant(POLICY), variant(CLAIM)]
    raw = raw_feed(spark, rows)
    first = build_stages(raw, RunConfig(), Lookups.defaults(spark)).fact.collect()
    later = build_stages(raw, RunConfig(eval_date=dt.date(2026, 3, 31)), Lookups.defaults(spark)).fact.collect()
    changing = {"eval_date", "submission_id", "prem", "qc_flag"}
    for a, b in zip(sorted(first, key=lambda r: str(r.claim_id)), sorted(later, key=lambda r: str(r.claim_id))):
        assert {k for k in a.asDict() if a[k] != b[k]} <= changing
        assert b.submission_id == "CARRIER_B_20260331"
        assert b.prem >= a.prem


def test_earned_premium_large_amounts_stay_exact(spark):
    # Premiums too large for long arithmetic take the decimal path; both must agree with Python.
    from decimal import ROUND_HALF_UP

    from casualty.functions.money import earned_premium

    rows = [(10**15 + 7, dt.date(2025, 1, 1), dt.date(2026, 1, 1)), (123_456_789, dt.date(2025, 3, 3), dt.date(2027, 3, 1)),
            (-999_999_999_999, dt.date(2025, 6, 1), dt.date(2026, 6, 1)), (5, dt.date(2025, 12, 1), dt.date(2025, 12, 1))]
    df = spark.createDataFrame(rows, "w bigint, eff date, exp date")
    got = [r.p for r in df.select(earned_premium("w", "eff", "exp", dt.date(2025, 12, 31)).alias("p")).collect()]
    for (w, eff, exp), p in zip(rows, got):
        term = max(1, (exp - eff).days)
        elapsed = max(0, (dt.date(2025, 12, 31) - eff).days)
        exact = (Decimal(abs(w)) * min(elapsed, term) / term).quantize(Decimal("0.001"), ROUND_HALF_UP)
        assert p == (exact if w >= 0 else -exact)
