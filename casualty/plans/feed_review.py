"""Reviewing a raw feed before its carrier is asked to correct it.

Both reports work on the landed feed (``read_feed(..., landing_columns=True)``)
and are grouped counts, so a value or a row that is repeated without end is
collapsed in each task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casualty.operators.enrich import add_incurred_indemnity, filter_gl_lines, raw_gl_lines
from casualty.operators.standardize import stage_feed
from casualty.plans.suite import POLICY_TYPES, RAW_STATUSES
from casualty.schemas import RAW_COLUMNS
from casualty.sources.literals import sql_literal


def repeated_rows(landed: DataFrame) -> DataFrame:
    """GL rows sent more than once, with the premium and losses that the fact counts again.

    Rows are copies when all declared columns are equal, NULL matching NULL;
    landing file and time may differ. They are told apart by a SHA-256 of the
    row, so insured names and addresses are compared but never shuffled.
    """
    row = F.to_json(F.struct(*[name for name, _ in RAW_COLUMNS]))
    marked = raw_gl_lines(landed).withColumn("row_digest", F.unhex(F.sha2(row, 256)))
    rows = add_incurred_indemnity(filter_gl_lines(stage_feed(marked, keep=["row_digest", "src_file", "loaded_at"])))
    return (
        rows.groupBy("policy_id", "claim_id", "wprem", "tl_inc_indem", "row_digest")
        .agg(
            F.count("*").alias("copies"),
            F.count_distinct("src_file").alias("files"),
            F.min("loaded_at").alias("first_loaded_at"),
            F.max("loaded_at").alias("last_loaded_at"),
        )
        .where("copies > 1")
        .select(
            "policy_id", "claim_id", "copies", "files", "first_loaded_at", "last_loaded_at",
            F.expr("(copies - 1) * wprem").alias("extra_written_premium"),
            F.expr("(copies - 1) * tl_inc_indem").alias("extra_incurred_indemnity"),
        )
    )


def _outside(column: str, accepted: tuple[str, ...]) -> str:
    return f"{column} NOT IN ({', '.join(map(sql_literal, accepted))})"


#: Raw column -> the staged rows on which its value fails an error check.
FAULTS = {
    "eff_dt": "policy_eff_date IS NULL",
    "exp_dt": "policy_exp_date IS NULL",
    "pol_nbr": "policy_id IS NULL",
    "asl": "asl_normalized IS NULL",
    "wrt_prem": "wprem IS NULL",
    "pol_type": _outside("top", POLICY_TYPES),
    "clm_status": f"claim_id IS NOT NULL AND {_outside('clm_status_raw', RAW_STATUSES)}",
}


def trace_errors(landed: DataFrame) -> DataFrame:
    """Each raw value that fails an error check of the staged feed, by landing file, with its row count.

    Values are as the carrier sent them; a row with several faults counts under each.
    """
    staged = stage_feed(landed, keep=["src_file", *FAULTS])
    faults = ", ".join(
        f"CASE WHEN {broken} THEN named_struct('source_column', '{column}', 'raw_value', CAST({column} AS STRING)) END"
        for column, broken in FAULTS.items()
    )
    return (
        staged.selectExpr("src_file", f"inline(array_compact(array({faults})))")
        .groupBy("src_file", "source_column", "raw_value")
        .agg(F.count("*").alias("n_rows"))
    )
