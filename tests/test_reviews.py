"""Reports on the feed, claim development, per-carrier checks and exports, against plain Python."""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict

import pytest

from casualty.config import RunConfig
from casualty.operators.fact import build_fact
from casualty.plans import queries
from casualty.schemas import FACT_ORDER, FACT_SCHEMA, RAW_COLUMNS
from casualty.sources.export import export_submissions, read_submissions
from casualty.sources.lookups import Lookups
from casualty.sources.tables import new_run_folder
from tests.compare import differences
from tests.feeds import CLAIM, POLICY, raw_feed, variant


@pytest.fixture(scope="module")
def folder(data_dir):
    return str(data_dir / "odd")


@pytest.fixture(scope="module")
def landed(spark, folder):
    return queries.landed_feed(spark, folder).collect()


def test_repeated_rows_are_those_equal_in_every_declared_column(spark, folder, landed):
    groups = defaultdict(list)
    for r in landed:
        if str(r.asl) in ("17.1", "17.2", "18.1", "18.2"):
            groups[tuple(r[name] for name, _ in RAW_COLUMNS)].append(r)
    expected = [
        (g[0].pol_nbr, len(g), len({r.src_file for r in g}), min(r.loaded_at for r in g), max(r.loaded_at for r in g),
         None if g[0].wrt_prem is None else (len(g) - 1) * int(g[0].wrt_prem))
        for g in groups.values() if len(g) > 1
    ]
    found = queries.repeated_feed_rows(spark, folder).drop("claim_id", "extra_incurred_indemnity").collect()
    assert expected and not differences([tuple(r) for r in found], expected)


def test_traced_values_add_up_to_the_failed_checks(spark, folder, landed):
    traced = Counter()
    for r in queries.trace_feed_errors(spark, folder).collect():
        traced[r.source_column] += r.n_rows
    nulls = {r.check_column: r.failures for r in queries.check_staged_not_null(spark, folder).collect()}
    values = Counter()
    for r in queries.check_staged_accepted_values(spark, folder).collect():
        values[r.check_column] += r.n_records
    assert traced == Counter({
        "eff_dt": nulls["policy_eff_date"], "exp_dt": nulls["policy_exp_date"], "pol_nbr": nulls["policy_id"],
        "asl": nulls["asl_normalized"], "wrt_prem": nulls["wprem"], "pol_type": values["top"], "clm_status": values["clm_status_raw"],
    })


def _chain_ladder(cells: Counter, last: int) -> dict:
    """(subline, accident year) -> reported claims and factor, by the triangle's definition."""
    out = {}
    for sub in {s for s, _, _ in cells}:
        years = sorted({a for s, a, _ in cells if s == sub})

        def known(a, age):
            return sum(n for (s, y, r), n in cells.items() if s == sub and y == a and r <= a + age)

        for a in years:
            factor = 1.0
            for age in range(last - a, last - years[0]):
                old = [y for y in years if y <= last - 1 - age]
                before = sum(known(y, age) for y in old)
                factor *= sum(known(y, age + 1) for y in old) / before if before else 1
            out[sub, a] = (known(a, last - a), factor)
    return out


def test_location_and_claimant_ids_are_kept_as_sent(spark, folder):
    raw = spark.read.parquet(f"{folder}/gl_feed_sites.parquet").where("asl IN (17.1, 17.2, 18.1, 18.2)").collect()
    for column, query, name in (("loc_nbr", queries.metrics_by_location, "location_id"), ("clmt_nbr", queries.metrics_by_claimant, "claimant_id")):
        count, written = Counter(), Counter()
        for r in raw:
            key = None if r[column] == "NULL" else r[column]
            count[key] += 1
            written[key] += int(r.wrt_prem or 0)
        found = query(spark, folder).collect()
        assert {r[name]: r.transaction_count for r in found} == count
        assert {r[name]: r.written_premium or 0 for r in found} == written


def test_each_carrier_has_every_check(spark, folder):
    report = {(r.carrier_code, r.stage, r.check_name, r.check_column): r for r in queries.check_suite_by_carrier(spark, folder).collect()}
    assert len(report) == 136
    for r in queries.check_staged_not_null(spark, folder).collect():
        assert report["CARRIER_B", "staged", "not_null", r.check_column].failures == r.failures
    orphans = report["CARRIER_B", "fact", "check_orphan_claims", ""]
    assert orphans.failures == queries.check_orphan_claims(spark, folder).count() and orphans.severity == "warn"


def test_exported_text_comes_back_unchanged(spark):
    # made-up loss types that delimited files easily spoil
    texts = ["", " a ", "a,b", 'say "x"', '"', '""', "back\\slash\\", '\\"', "two\nlines", "cr\r\nlf", "lone\rcr", "null", "Null", "#x", "Zürich", None, "\t", ","]
    raw = raw_feed(spark, [variant(CLAIM, loss_type=t) for t in texts] + [variant(POLICY)] * 2)
    fact = build_fact(raw, RunConfig(), Lookups.defaults(spark))
    path = new_run_folder(spark, "test-export")
    other = build_fact(raw_feed(spark, [variant(POLICY)]), RunConfig("CARRIER_A", dt.date(2025, 12, 31)), Lookups.defaults(spark))
    export_submissions(other, path)
    for _ in range(2):  # a rerun replaces the submission's own files only
        export_submissions(fact, path)
    found = read_submissions(spark, path)
    assert found.columns == FACT_ORDER and [f.dataType for f in found.schema] == [f.dataType for f in FACT_SCHEMA]
    diff = differences([tuple(r) for r in found.collect()], [tuple(r) for r in fact.unionByName(other).collect()])
    assert not diff, diff
