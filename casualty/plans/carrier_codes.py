"""Build one fact over several carriers, each read through its own code book wherever that is fit for use."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from casualty.config import RunConfig
from casualty.operators.fact import build_fact
from casualty.sources.lookups import Lookups, default_code_book, validate_code_book
from casualty.sources.tables import read_fact, store_fact


def overlapping_sets(book: DataFrame) -> list[str]:
    """Band sets in which some whole number lies in two bands; a band without upper bound is open-ended."""
    before = Window.partitionBy("code_set").orderBy("band_min", F.col("band_max").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    reached = F.max(F.coalesce("band_max", F.lit(2**63 - 1))).over(before)
    bands = book.where("band_min IS NOT NULL AND (band_max IS NULL OR band_max >= band_min)").withColumn("reached", reached)
    return sorted(r.code_set for r in bands.where("reached >= band_min").select("code_set").distinct().collect())


def judge_code_book(book: DataFrame) -> dict[str, list[str]]:
    """The failed checks of each code set: empty for one that is fit for use, ``no_rows`` for one that is not supplied."""
    supplied = {r.code_set for r in book.select("code_set").distinct().collect()}
    overlapping = overlapping_sets(book)
    failed: dict[str, list[str]] = {}
    for row in validate_code_book(book).collect():
        own = failed.setdefault(row.code_set, [])
        if row.failures and row.code_set in supplied:
            own.append(row.check_name)
    return {s: checks + ["bands_overlap"] * (s in overlapping) if s in supplied else ["no_rows"] for s, checks in failed.items()}


def build_carriers_fact(feeds: Sequence[tuple[DataFrame, RunConfig]], codes: DataFrame, folder: str) -> DataFrame:
    """Store the fact of every carrier in one table, each with its own lookups, and return it.

    ``codes`` holds a code book per ``carrier_code``. A code set that is not
    supplied or not fit for use gives way to the default one; which set was
    used, and why, is kept in ``folder``/code_sets.
    """
    spark = codes.sparkSession
    defaults = default_code_book(spark)
    used = []
    for raw, config in feeds:
        own = codes.where(F.col("carrier_code") == config.carrier_code).select(*defaults.columns)
        judged = judge_code_book(own)
        fit = [s for s, failed in judged.items() if not failed]
        used += [(config.carrier_code, s, "default" if failed else "own", failed) for s, failed in judged.items()]
        lookups = Lookups.from_validated(own.where(F.col("code_set").isin(fit)))
        store_fact(spark, build_fact(raw, config, lookups), f"{folder}/fact", config)
    report = spark.createDataFrame(used, "carrier_code string, code_set string, used string, failed_checks array<string>")
    report.coalesce(1).write.mode("overwrite").parquet(f"{folder}/code_sets")
    return read_fact(spark, f"{folder}/fact")
