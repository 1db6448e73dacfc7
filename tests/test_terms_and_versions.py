"""Policy terms, claim versions and their streams against plain Python over odd rows (nulls, repeats, equal keys)."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict
from decimal import Decimal

import pytest

from casualty.operators import claim_versions
from casualty.operators.terms import coverage_gaps as gaps, terms_in_force
from casualty.plans import queries
from casualty.sources.lookups import Lookups
from casualty.sources.tables import new_run_folder
from casualty.streaming.claim_history import read_history, start_history_stream
from casualty.streaming.premium_alerts import start_alert_stream
from tests.compare import differences

DAY = dt.timedelta(days=1)


@pytest.fixture(scope="module")
def folder(data_dir):
    return str(data_dir / "odd")


@pytest.fixture(scope="module")
def register(spark, folder):
    terms = defaultdict(set)
    for r in queries.table(spark, folder, "gl_policy_terms").collect():
        if r.eff_date and r.exp_date and (end := min(r.exp_date, r.cancelled_on or r.exp_date)) > r.eff_date:
            terms[r.pol_nbr.strip(" ")].add((r.eff_date, r.term_no, r.exp_date, end))
    return terms


def test_each_claim_gets_the_term_in_force(spark, folder, register):
    rows = queries.claims_by_policy_term(spark, folder).collect()
    claims = queries.main_fact(spark, folder).where("claim_id IS NOT NULL")
    assert len(rows) == claims.count()
    found = 0
    for r in rows:
        own = [t for t in register.get((r.policy_id or "").strip(" "), ()) if r.loss_date and t[0] <= r.loss_date < t[3]]
        start, number, end, _ = max(own, default=(None,) * 4)
        assert (r.term_eff_date, r.term_no, r.term_exp_date) == (start, number, end)
        found += bool(own)
    assert 0 < found < len(rows)


def test_open_ended_terms_and_no_claims(spark):
    register = spark.createDataFrame([("P ", 1, dt.date(2020, 1, 1), dt.date(9999, 12, 31), None)], "pol_nbr string, term_no long, eff_date date, exp_date date, cancelled_on date")
    claims = spark.createDataFrame([("P", dt.date(2024, 5, 5)), ("P", dt.date(2019, 12, 31)), (None, None)], "policy_id string, loss_date date")
    assert sorted(r.term_no or 0 for r in terms_in_force(claims, register).collect()) == [0, 0, 1]
    assert terms_in_force(claims.limit(0), register).count() == 0
    assert gaps(register).count() == 0


def test_terms_are_not_repeated_for_the_months_they_cover(spark):
    register = spark.range(2_000).selectExpr(
        "concat('P', id % 500) AS pol_nbr", "id AS term_no", "date_add(DATE'2020-01-01', int(id % 500)) AS eff_date",
        "date_add(DATE'2021-01-01', int(id % 500)) AS exp_date", "CAST(if(id >= 1500, date_add(DATE'2020-01-01', int(id % 500) + 40), NULL) AS DATE) AS cancelled_on",
    )
    claims = spark.range(500).selectExpr("concat('P', id) AS policy_id", "date_add(DATE'2020-02-01', int(id + id % 2 * 60)) AS loss_date")
    found = terms_in_force(claims, register)
    # the last term of each policy is cancelled after 40 days, the one before lasts
    assert all(r.term_no == int(r.policy_id[1:]) + (1_000 if int(r.policy_id[1:]) % 2 else 1_500) for r in found.collect())
    assert "explode" not in found._jdf.queryExecution().optimizedPlan().toString()


def test_gaps_are_the_uncovered_days(spark, folder, register):
    expected = []
    for policy, terms in register.items():
        covered = {start + DAY * i for start, _, _, end in terms for i in range((end - start).days)}
        day, last = min(covered), max(covered)
        while day < last:
            start = day
            while day not in covered:
                day += DAY
            if day > start:
                expected.append((policy, start, day - DAY, (day - start).days))
            day += DAY
    assert expected and not differences([tuple(r) for r in queries.coverage_gaps(spark, folder).collect()], expected)


def test_distinct_policies_of_any_range(spark, folder):
    months = defaultdict(set)
    for r in queries.table(spark, folder, "gl_policy_terms").collect():
        if r.eff_date:
            months[r.eff_date.replace(day=1)].add(r.pol_nbr.strip(" "))
    found = {(r.from_month, r.to_month): r.distinct_policies for r in queries.distinct_policies_over_time(spark, folder).collect()}
    assert set(found) == {(a, b) for a in months for b in months if a <= b}
    for a in months:
        seen = set()
        for b in sorted(m for m in months if m >= a):
            seen |= months[b]
            assert abs(found[a, b] - len(seen)) <= max(2, 0.05 * len(seen))


def _versions(spark, folder):
    """Landings by claim and version, in order; of those at one moment the greatest, NULL lowest."""
    order = lambda r: tuple((v is not None, v) if v is not None else (False,) for v in r)
    landings = defaultdict(dict)
    for r in queries.table(spark, folder, "gl_claim_versions").collect():
        own = landings[r.claim_nbr, r.version_no]
        own[r.loaded_at] = max(own.get(r.loaded_at, r), r, key=order)
    return {k: [v[t] for t in sorted(v)] for k, v in landings.items()}


def test_corrections_are_the_differences_between_landings(spark, folder):
    text = lambda v: None if v is None else str(v)
    expected = [
        (*key, new.loaded_at, c, text(old[c]), text(new[c]), new.src_file)
        for key, rows in _versions(spark, folder).items() for old, new in zip(rows, rows[1:], strict=False)
        for c in claim_versions.STATE if old[c] != new[c]
    ]
    assert expected and not differences([tuple(r) for r in queries.feed_corrections(spark, folder).collect()], expected)


def _history(spark, folder):
    claims = defaultdict(list)
    for (claim, _), rows in _versions(spark, folder).items():
        claims[claim].append(rows[-1])
    for rows in claims.values():
        rows.sort(key=lambda r: (r.valued_on, r.version_no))
    return claims


def test_history_does_not_depend_on_arrival(spark, folder):
    expected = [
        (r.claim_nbr, r.version_no, r.action, r.valued_on, after.valued_on if after else None, *r[4:13])
        for rows in _history(spark, folder).values() for r, after in zip(rows, [*rows[1:], None], strict=True)
    ]
    run = new_run_folder(spark, "test-history")
    table = queries.table(spark, folder, "gl_claim_versions")
    for late in (True, False, False):  # the latest landings first, and the others twice
        table.where((table.loaded_at >= "2024-06-01") == late).write.mode("append").parquet(f"{run}/landing")
        start_history_stream(spark, f"{run}/landing", run, f"{run}/checkpoint", buckets=3).awaitTermination()
    assert not differences([tuple(r) for r in read_history(spark, run).collect()], expected)


def test_projected_losses(spark, folder):
    subs = {"17.1": "GL-PO", "17.2": "GL-PO", "18.1": "GL-PC", "18.2": "GL-PC"}
    triangle = defaultdict(Decimal)
    accidents = claim_versions.history(queries.table(spark, folder, "gl_claim_versions"))
    parsed = {r.acc_dt: r.d for r in accidents.select("acc_dt", claim_versions.parse_mixed_date(claim_versions.null_sentinel_sql("acc_dt"), claim_versions.LOSS_DATE_LAYOUTS).alias("d")).distinct().collect()}
    for rows in _history(spark, folder).values():
        on = lambda year, rows=rows: next((r for r in reversed(rows) if r.valued_on <= dt.date(year, 12, 31)), None)
        last = on(2025)
        if last is None or str(last.asl) not in subs or parsed[last.acc_dt] is None:
            continue
        for year in range(parsed[last.acc_dt].year, 2026):
            state = on(year)
            if state is not None:
                amount = 0 if state.action == "VOID" else (state.pd_indem or 0) + (state.case_rsv or 0) - (state.recovery_amt or 0)
                triangle[subs[str(last.asl)], parsed[last.acc_dt].year, year - parsed[last.acc_dt].year] += amount
    found = {(r["sub"], r.acc_year): r for r in queries.reserve_losses(spark, folder).collect()}
    assert set(found) == {(s, a) for s, a, d in triangle if a + d == 2025}
    for (sub, year), r in found.items():
        factor = 1.0
        for d in range(2025 - year, 2025 - min(a for s, a, _ in triangle if s == sub)):
            old = [a for a in range(1990, 2025 - d)]
            before, after = (sum(triangle.get((sub, a, d + k), 0) for a in old) for k in (0, 1))
            factor *= float(after) / float(before) if before > 0 else 1
        assert r.incurred == triangle[sub, year, 2025 - year]
        assert r.development_factor == pytest.approx(factor)
        assert r.unreported_losses == pytest.approx(r.ultimate_losses - float(r.incurred), abs=1e-3)
    assert claim_versions.incurred_triangle(accidents.limit(0), Lookups.defaults(spark), 2025).count() == 0


@pytest.mark.parametrize("ends", [["2022-03-01", "2024-07-01"], []])
def test_alerts_do_not_depend_on_batches(spark, folder, ends):
    feed = queries.table(spark, folder, "gl_feed")
    premium, claims, reached = {}, {}, dt.datetime.min
    for r in feed.collect():
        reached = max(reached, r.loaded_at)
        if r.pol_nbr is not None:
            policy, claim = r.pol_nbr.strip(" "), None if r.claim_nbr in (None, "NULL") else r.claim_nbr
            if claim is None:
                premium[policy] = min(premium.get(policy, r.loaded_at), r.loaded_at)
            elif str(r.asl) in ("17.1", "17.2", "18.1", "18.2"):
                claims[policy, claim] = min(claims.get((policy, claim), r.loaded_at), r.loaded_at)
    expected = [(*c, at, at + 30 * DAY) for c, at in claims.items() if at + 30 * DAY < reached and premium.get(c[0], reached) > at + 30 * DAY]
    run, start = new_run_folder(spark, "test-alerts"), "0001-01-01"
    for end in [*ends, "9999-01-01"]:
        feed.where((feed.loaded_at >= start) & (feed.loaded_at < end)).write.mode("append").parquet(f"{run}/landing")
        start_alert_stream(spark, f"{run}/landing", f"{run}/alerts", f"{run}/checkpoint").awaitTermination()
        start = end
    assert expected and not differences([tuple(r) for r in spark.read.parquet(f"{run}/alerts").collect()], expected)


def test_many_policies_share_the_state_of_alerts(spark):
    run = new_run_folder(spark, "test-alert-keys")
    feed = spark.range(3_000).selectExpr(
        "concat('P', id % 1500) AS pol_nbr", "if(id < 1500, concat('C', id), NULL) AS claim_nbr", "CAST(17.1 AS DECIMAL(3,1)) AS asl",
        "timestamp'2024-01-01' + make_dt_interval(if(id < 1500, 0, int(id % 60))) AS loaded_at",
    )
    feed.write.parquet(f"{run}/landing")
    query = start_alert_stream(spark, f"{run}/landing", f"{run}/alerts", f"{run}/checkpoint")
    query.awaitTermination()
    late = {f"P{i}" for i in range(1500) if i % 60 > 30}
    found = spark.read.parquet(f"{run}/alerts").collect()
    assert len(found) == len(late) and {r.policy_id for r in found} == late
    assert 0 < max(p.stateOperators[0].numRowsTotal for p in query.recentProgress) <= 256


def test_cube_holds_every_subtotal(spark, folder):
    fact = queries.main_fact(spark, folder).select("st", "sub", "policy_size_band", "wprem", "prem").collect()
    names = ("st", "sub", "policy_size_band")
    expected = defaultdict(lambda: [0, None, None])
    for r in fact:
        for mask in range(8):
            by = [n for i, n in enumerate(names) if mask >> i & 1]
            own = expected[(",".join(by), *(r[n] if n in by else None for n in names))]
            own[0] += 1
            for i, v in ((1, r.wprem), (2, r.prem)):
                own[i] = own[i] if v is None else v + (own[i] or 0)
    found = queries.metrics_cube(spark, folder).select("grouped_by", *names, "transaction_count", "written_premium", "earned_premium")
    assert not differences([tuple(r) for r in found.collect()], [(*k, *v) for k, v in expected.items()])
