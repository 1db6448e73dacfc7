"""The declared check suite of a run: lookups, every stage and the fact.

68 checks: 19 on the lookups, 12 on the staged feed, 17 on the GL stages,
16 on the fact and 4 hand-written ones (premium reconciliation, loss ratio,
share of negative incurred, orphan claims).

The stage and fact checks all read one frame (``checked_frame``): every
staged row carried through the enrichments and marked ``is_gl``. A GL stage
or the fact is that frame's ``is_gl`` rows, so the suite scans the feed once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casualty.config import GL_ASL_CODES
from casualty.operators.checks import (
    Check,
    above_share_sql,
    below_share_sql,
    accepted_values,
    amount,
    earned_within_written,
    evaluate_checks,
    expression,
    not_null,
    orphan_claim,
    row_check,
)
from casualty.sources.lookups import (
    COVERAGE_TRIGGERS,
    LOSS_SIZE_BANDS,
    POLICY_SIZE_BANDS,
    STATUS_CODES,
    SUBLINES,
    validate_code_book,
)

STAGED_REQUIRED = (
    "carrier_code", "submission_id", "eval_date", "policy_id", "asl_normalized",
    "policy_eff_date", "policy_exp_date", "wprem",
)
FACT_REQUIRED = (
    "carrier_code", "submission_id", "eval_date", "policy_id", "policy_eff_date",
    "policy_exp_date", "st", "sub", "cov", "wprem",
)
POLICY_TYPES = ("MONO", "PKG")
RAW_STATUSES = ("OPEN", "CLSD", "REOP")
QUARTERS = ("1", "2", "3", "4")

# Hand-written checks and their severities.
RECONCILIATION = ("premium_reconciliation", "error")
LOSS_RATIO = ("loss_ratio_in_bounds", "warn")
NEGATIVE_SHARE = ("negative_incurred_share", "warn")
ORPHANS = ("orphan_claims", "warn")


def staged_checks(carriers: Sequence[str]) -> list[Check]:
    claim = "claim_id IS NOT NULL"
    return [
        *[not_null("staged", c) for c in STAGED_REQUIRED],
        accepted_values("staged", "carrier_code", carriers),
        accepted_values("staged", "top", POLICY_TYPES),
        accepted_values("staged", "clm_status_raw", RAW_STATUSES, scope=claim),
        expression("staged", "wprem >= 0", "wprem", severity="warn"),
    ]


def gl_stage_checks() -> list[Check]:
    gl = "is_gl"
    return [
        not_null("filtered", "policy_id", scope=gl),
        not_null("filtered", "wprem", scope=gl),
        accepted_values("filtered", "asl_normalized", GL_ASL_CODES, scope=gl),
        not_null("policies", "policy_id", scope=gl),
        not_null("policies", "year", scope=gl),
        not_null("policies", "qtr", scope=gl),
        accepted_values("policies", "sub", SUBLINES, scope=gl),
        accepted_values("policies", "cov", COVERAGE_TRIGGERS, scope=gl),
        accepted_values("policies", "policy_size_band", POLICY_SIZE_BANDS, scope=gl),
        accepted_values("policies", "qtr", QUARTERS, scope=gl),
        accepted_values("policies", "acc_qtr", QUARTERS, scope=gl),
        accepted_values("policies", "rep_qtr", QUARTERS, scope=gl),
        expression("policies", earned_within_written(), "prem", scope=gl, severity="warn"),
        accepted_values("claims", "claim_status", STATUS_CODES, scope=gl),
        accepted_values("claims", "i_occs", ("1",), scope=gl),
        accepted_values("claims", "p_occs", ("1",), scope=gl),
        accepted_values("banded", "sol", LOSS_SIZE_BANDS, scope=gl),
    ]


def fact_checks() -> list[Check]:
    gl = "is_gl"
    return [
        *[not_null("fact", c, scope=gl, severity="warn" if c == "st" else "error") for c in FACT_REQUIRED],
        accepted_values("fact", "policy_size_band", POLICY_SIZE_BANDS, scope=gl),
        accepted_values("fact", "sub", SUBLINES, scope=gl),
        accepted_values("fact", "cov", COVERAGE_TRIGGERS, scope=gl),
        accepted_values("fact", "sol", LOSS_SIZE_BANDS, scope=gl),
        accepted_values("fact", "claim_status", STATUS_CODES, scope=gl),
        expression("fact", earned_within_written(), "prem", scope=gl),
    ]


def _measures() -> list[Check]:
    """Totals for the hand-written checks, gathered in the same pass."""
    gl = "is_gl"
    claim = "is_gl AND claim_id IS NOT NULL"
    return [
        amount("measure", "mart_wprem", "coalesce(wprem, 0)", scope=gl),
        amount("measure", "total_prem", "coalesce(prem, 0)", scope=gl),
        amount("measure", "total_inc", "coalesce(tl_inc_indem, 0)", scope=gl),
        amount("measure", "claims", "1", scope=claim),
        row_check("measure", "neg_claims", "tl_inc_indem < 0", scope=claim, severity="info"),
    ]


def declared_row_checks(carriers: Sequence[str]) -> list[Check]:
    """The 45 stage and fact checks, plus the orphan-claims row check."""
    orphan = row_check("fact", ORPHANS[0], orphan_claim(), scope="is_gl", severity=ORPHANS[1])
    return [*staged_checks(carriers), *gl_stage_checks(), *fact_checks(), orphan]


REPORT_COLUMNS = ("table_name", "check_name", "check_column", "severity", "failures", "status")


def run_check_suite(
    checked: DataFrame,
    source: DataFrame,
    code_book: DataFrame,
    carriers: Sequence[str],
    *,
    tolerance: float = 0.001,
    loss_ratio_bounds: tuple[str, str] = ("0.2", "2.0"),
    negative_limit: str = "0.05",
) -> DataFrame:
    """Every declared check of a run, one report row each.

    ``checked`` is the run's ``checked_frame``; ``source`` its GL rows before any
    lookup, whose written premium the fact must reconcile with; ``code_book`` the long lookup
    table the run uses. Columns: table_name, check_name, check_column,
    severity, failures, status ('pass' or the severity).
    """
    row_checks = declared_row_checks(carriers)
    results = evaluate_checks(checked, row_checks + _measures())
    written = source.agg(F.coalesce(F.sum("wprem"), F.lit(0)).alias("total")).selectExpr(
        "-1 AS check_no", "'measure' AS table_name", "'src_wprem' AS check_name", "CAST(NULL AS STRING) AS check_column",
        "'info' AS severity", "0L AS failures", "CAST(total AS DECIMAL(38,3)) AS total", "'pass' AS status",
    )
    results = results.unionByName(written)
    # One row holding every check's result (a list bounded by the number of
    # declared checks), so the feed is aggregated once for both the declared
    # rows and the totals behind the hand-written checks.
    packed = results.agg(
        F.expr(f"array_sort(collect_list(struct(check_no, {', '.join(REPORT_COLUMNS)}, total)))").alias("rows")
    ).withColumn(
        "m",
        F.expr(
            "map_from_entries(transform(filter(rows, r -> r.table_name = 'measure'), "
            "r -> struct(r.check_name, coalesce(r.total, CAST(r.failures AS DECIMAL(38,3))))))"
        ),
    )
    src, mart = "m['src_wprem']", "m['mart_wprem']"
    prem, inc = "m['total_prem']", "m['total_inc']"
    neg, claims = "m['neg_claims']", "m['claims']"
    low, high = loss_ratio_bounds
    unreconciled = f"{src} > 0 AND NOT ({below_share_sql(f'abs({src} - {mart})', src, str(tolerance))})"
    outside = f"{prem} > 0 AND ({below_share_sql(inc, prem, low)} OR {above_share_sql(inc, prem, high)})"
    too_many_neg = f"{claims} > 0 AND {above_share_sql(neg, claims, negative_limit)}"

    def entry(check: tuple[str, str], column: str, failed: str) -> str:
        failures = f"CAST(CASE WHEN coalesce({failed}, FALSE) THEN 1 ELSE 0 END AS BIGINT)"
        return (
            f"named_struct('table_name', 'fact', 'check_name', '{check[0]}', 'check_column', '{column}', "
            f"'severity', '{check[1]}', 'failures', {failures}, "
            f"'status', CASE WHEN {failures} = 0 THEN 'pass' ELSE '{check[1]}' END)"
        )

    fields = ", ".join(f"'{c}', r.{c}" for c in REPORT_COLUMNS)
    declared = f"transform(filter(rows, r -> r.table_name != 'measure'), r -> named_struct({fields}))"
    custom = ", ".join([
        entry(RECONCILIATION, "wprem", unreconciled),
        entry(LOSS_RATIO, "tl_inc_indem", outside),
        entry(NEGATIVE_SHARE, "tl_inc_indem", too_many_neg),
    ])
    stage_rows = packed.selectExpr(f"inline(concat({declared}, array({custom})))")

    lookups = validate_code_book(code_book).select(
        F.concat(F.lit("lookup:"), F.col("code_set")).alias("table_name"),
        "check_name",
        F.regexp_extract("check_name", "(code|label|band_min)$", 1).alias("check_column"),
        "severity",
        "failures",
        "status",
    )
    return lookups.unionByName(stage_rows)
