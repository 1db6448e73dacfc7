"""Standardizing a raw feed into the 24 staged columns.

One projection: it stamps the run, renames the identifiers, cleans codes,
parses dates and types the amounts. Insured name, address and city are never
selected, so a columnar scan never reads them.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame

from casualty.config import RunConfig
from casualty.functions.cleaning import (
    NULL_SENTINEL,
    clean_state_sql,
    clean_zip_sql,
    normalize_asl_sql,
    null_sentinel_sql,
    pad_class_code_sql,
    upper_trim_sql,
)
from casualty.functions.dates import LOSS_DATE_LAYOUTS, POLICY_DATE_LAYOUTS, parse_mixed_date_sql
from casualty.schemas import STAGED_COLUMNS
from casualty.sources.literals import sql_literal

# Each rule below gives SQL text per staged column, so the whole
# standardization is one projection built in one call.


def stamp_submission(config: RunConfig) -> dict[str, str]:
    """The run stamp: carrier, submission id and evaluation date as literals."""
    return {
        "carrier_code": sql_literal(config.carrier_code),
        "submission_id": sql_literal(config.submission_id),
        "eval_date": f"DATE '{config.eval_date.isoformat()}'",
    }


def select_identifiers(columns: Collection[str] = ()) -> dict[str, str]:
    """Policy, claim, location and claimant numbers as ids; the text NULL is no id.

    Location and claimant are NULL unless the feed's ``columns`` include them.

    Insured name, address and city, and the carrier's own earned figure, are
    never selected.
    """
    return {
        "policy_id": "pol_nbr",
        "claim_id": null_sentinel_sql("claim_nbr"),
        "location_id": null_sentinel_sql("loc_nbr") if "loc_nbr" in columns else "NULL",
        "claimant_id": null_sentinel_sql("clmt_nbr") if "clmt_nbr" in columns else "NULL",
    }


def clean_codes() -> dict[str, str]:
    """State, ZIP, annual statement line and class code, cleaned."""
    return {
        "state": clean_state_sql("insrd_st"),
        "zip_cd": clean_zip_sql("insrd_zip"),
        "asl_normalized": normalize_asl_sql("asl"),
        "class_cd": pad_class_code_sql("class_cd"),
    }


def parse_policy_dates(layouts=POLICY_DATE_LAYOUTS) -> dict[str, str]:
    """Effective and expiry dates from their mixed-format text."""
    return {
        "policy_eff_date": parse_mixed_date_sql("eff_dt", layouts),
        "policy_exp_date": parse_mixed_date_sql("exp_dt", layouts),
    }


def parse_loss_dates(layouts=LOSS_DATE_LAYOUTS) -> dict[str, str]:
    """Accident and report dates; the exact text NULL means no date."""
    return {
        "acc_date": parse_mixed_date_sql(null_sentinel_sql("acc_dt", NULL_SENTINEL), layouts),
        "rpt_date": parse_mixed_date_sql(null_sentinel_sql("rpt_dt", NULL_SENTINEL), layouts),
    }


def clean_categoricals() -> dict[str, str]:
    """Policy type and raw claim status trimmed and upper-cased; loss type kept as sent."""
    return {
        "top": upper_trim_sql("pol_type"),
        "clm_status_raw": upper_trim_sql(null_sentinel_sql("clm_status")),
        "tol": null_sentinel_sql("loss_type"),
    }


def cast_amounts() -> dict[str, str]:
    """Written premium as a whole number; loss amounts at two decimals."""
    return {
        "wprem": "CAST(round(wrt_prem, 0) AS BIGINT)",
        "pd_indem": "pd_indem",
        "case_rsv": "case_rsv",
        "recovery_amt": "recovery_amt",
        "p_alae_raw": "pd_alae",
        "i_alae_raw": "total_alae",
    }


def stage_feed(
    raw: DataFrame,
    config: RunConfig = RunConfig(),
    *,
    policy_date_layouts=POLICY_DATE_LAYOUTS,
    loss_date_layouts=LOSS_DATE_LAYOUTS,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Standardize a raw feed (canonical column names) into the staged layout.

    One projection of the run stamp, identifiers, cleaned codes, parsed dates,
    cleaned categoricals and typed amounts. ``keep`` passes extra raw
    columns through after the staged ones (for example landing metadata).
    """
    exprs = {
        **stamp_submission(config),
        **select_identifiers(raw.columns),
        **clean_codes(),
        **parse_policy_dates(policy_date_layouts),
        **parse_loss_dates(loss_date_layouts),
        **clean_categoricals(),
        **cast_amounts(),
    }
    cols = [f"CAST({exprs[name]} AS {kind}) AS `{name}`" for name, kind in STAGED_COLUMNS]
    return raw.selectExpr(*cols, *[f"`{k}`" for k in keep])


def union_carriers(staged: Sequence[DataFrame]) -> DataFrame:
    """Combine several carriers' staged feeds by column name, keeping duplicates."""
    if not staged:
        raise ValueError("no staged feeds to combine")
    out = staged[0]
    for other in staged[1:]:
        out = out.unionByName(other, allowMissingColumns=True)
    return out


union_staged = union_carriers
