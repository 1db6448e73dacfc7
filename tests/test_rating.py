"""Frequency relativities, credibility, projected ranges and accident quarters against plain Python, over odd rows."""

from __future__ import annotations

import datetime as dt
from decimal import ROUND_HALF_UP, Decimal

import numpy as np
import pytest
from casualty.plans import queries
from casualty.plans.carrier_codes import judge_code_book
from casualty.sources.tables import materialize

LAST = dt.date(2025, 12, 31)


@pytest.fixture(scope="module")
def folder(data_dir):
    return str(data_dir / "odd")


@pytest.fixture(scope="module")
def fact(spark, folder):
    return materialize(queries.main_fact(spark, folder), "test-fact")


def _earned(r, day):
    term = max(1, (r.policy_exp_date - r.policy_eff_date).days)
    share = Decimal(abs(r.wprem)) * min(max(0, (day - r.policy_eff_date).days), term) / term
    return share.quantize(Decimal("0.001"), ROUND_HALF_UP) * (-1 if r.wprem < 0 else 1)


def test_carriers_own_codes_count_only_where_fit(spark, folder):
    schema = "code_set string, code string, label string, band_min long, band_max long"
    book = spark.createDataFrame([
        ("asl_subline", "171", "GL-PC", None, None),
        ("claim_status", "OPEN", "O", None, None), ("claim_status", "OPEN", "R", None, None),
        ("policy_size", "SMALL", "SMALL", 0, 10), ("policy_size", "LARGE", "LARGE", 10, None),
        ("loss_size", "1", "1", 1, 10), ("loss_size", "2", "2", 11, None),
    ], schema)
    assert judge_code_book(book) == {
        "asl_subline": [], "asl_coverage": ["no_rows"], "policy_size": ["bands_overlap"], "loss_size": [], "claim_status": ["unique_code"],
    }
    found = queries.fact_with_carrier_codes(spark, folder)
    plain = queries.union_fact(spark, folder).unionByName(queries.sites_fact(spark, folder))
    count = lambda fact: {r.carrier_code: tuple(r) for r in fact.groupBy("carrier_code").agg({"*": "count", "wprem": "sum", "prem": "sum"}).collect()}
    assert count(found) == count(plain) and len(count(found)) == 3
    assert found.columns == plain.columns
