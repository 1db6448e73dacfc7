"""Row-level data-quality flags.

Each rule is a predicate over a GL row; a rule whose predicate is NULL does
not fire. The names of the rules that fire are joined with ``;`` in rule
order, or NULL when none fires. Flags never remove rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casualty.config import EARNED_TOLERANCE
from casualty.schemas import FLAGGED_STAGE_ORDER


def qc_rules() -> list[tuple[str, str]]:
    """The nine rules, in output order, as (flag name, SQL predicate over a GL row)."""
    claim = "claim_id IS NOT NULL"
    return [
        ("MISSING_STATE", "state IS NULL"),
        ("MISSING_YEAR", "year IS NULL"),
        ("MISSING_CLASS", "prem > 0 AND class_cd IS NULL"),
        ("EARNED_GT_WRITTEN", f"prem > wprem * CAST({EARNED_TOLERANCE} AS DECIMAL(4,3))"),
        ("NEGATIVE_INCURRED", f"{claim} AND tl_inc_indem < 0"),
        ("LOSS_BEFORE_INCEPTION", "cov = 'OCC' AND acc_date < policy_eff_date"),
        ("CLAIM_BEFORE_INCEPTION", "cov = 'CM' AND rpt_date < policy_eff_date"),
        ("STATUS_DATE_PROXY", claim),
        ("LOSS_ON_ZERO_PREM", f"{claim} AND coalesce(wprem, 0) = 0"),
    ]


QC_FLAG_NAMES: tuple[str, ...] = (
    "MISSING_STATE",
    "MISSING_YEAR",
    "MISSING_CLASS",
    "EARNED_GT_WRITTEN",
    "NEGATIVE_INCURRED",
    "LOSS_BEFORE_INCEPTION",
    "CLAIM_BEFORE_INCEPTION",
    "STATUS_DATE_PROXY",
    "LOSS_ON_ZERO_PREM",
)


def qc_flag(rules: list[tuple[str, str]] | None = None) -> Column:
    """The joined flag text: fired names in rule order, ``;``-separated, NULL if none."""
    fired = ", ".join(f"CASE WHEN {pred} THEN '{name}' END" for name, pred in (rules or qc_rules()))
    return F.expr(f"nullif(concat_ws(';', {fired}), '')")


def flag_quality(banded: DataFrame, rules: list[tuple[str, str]] | None = None) -> DataFrame:
    """Add ``qc_flag`` to banded GL rows."""
    return banded.withColumn("qc_flag", qc_flag(rules)).select(*FLAGGED_STAGE_ORDER)


add_qc_flags = flag_quality
