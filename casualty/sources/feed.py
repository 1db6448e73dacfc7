"""Reading a carrier's raw policy-and-claim feed.

Columns are bound by name, never by position, and cast to the declared
types. A carrier that lands its extract under its own column names has a
layout: a map from its names to the canonical raw names.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from functools import reduce
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from casualty.schemas import LANDING_COLUMNS, RAW_COLUMNS, SITE_COLUMNS, data_type

# Second carrier's extract: its column name -> canonical raw column name.
ALT_CARRIER_LAYOUT: dict[str, str] = {
    "policy_no": "pol_nbr",
    "named_insured": "insrd_name",
    "street_line": "insrd_addr_1",
    "city_name": "insrd_city",
    "state_code": "insrd_st",
    "postal_code": "insrd_zip",
    "inception_dt": "eff_dt",
    "expiration_dt": "exp_dt",
    "stat_line": "asl",
    "class_code": "class_cd",
    "written_prem": "wrt_prem",
    "earned_prem_reported": "ern_prem",
    "policy_form": "pol_type",
    "claim_no": "claim_nbr",
    "loss_dt": "acc_dt",
    "reported_dt": "rpt_dt",
    "claim_state": "clm_status",
    "cause_of_loss": "loss_type",
    "indemnity_paid": "pd_indem",
    "indemnity_reserve": "case_rsv",
    "expense_paid": "pd_alae",
    "expense_incurred": "total_alae",
    "subrogation_recovered": "recovery_amt",
}


def _typed(source: str, declared: str, stored: T.DataType, name: str) -> str:
    """SQL casting ``source`` to the declared type; a value that does not fit fails the job.

    Columns already of the declared type pass untouched. Text columns
    (delimited files) treat empty text and the exact text NULL as missing
    before a numeric cast.
    """
    target = data_type(declared)
    if stored == target:
        return source
    if isinstance(stored, T.StringType) and not isinstance(target, T.StringType):
        source = f"CASE WHEN trim({source}) NOT IN ('', 'NULL') THEN trim({source}) END"
    cast = f"try_cast({source} AS {declared})"
    unfit = f"{cast} IS NULL"
    if isinstance(target, T.DecimalType):  # a cast would round further decimals away
        back = f"CAST({cast} AS {stored.simpleString()}) <> {source}"
        more = f"CAST({source} AS STRING) RLIKE '[.][0-9]{{{target.scale}}}[0-9]*[1-9]'"
        if isinstance(stored, T.StringType):  # numbers written with an exponent say nothing by their digits
            more = f"CASE WHEN {source} RLIKE '[eE]' THEN CAST({cast} AS DOUBLE) <> CAST({source} AS DOUBLE) ELSE {more} END"
        unfit += f" OR {back if isinstance(stored, T.FractionalType) and not isinstance(stored, T.DecimalType) else more}"
    message = f"'value does not fit {declared} in column {name}: '"
    return (
        f"CASE WHEN {source} IS NOT NULL AND ({unfit}) "
        f"THEN raise_error(concat({message}, CAST({source} AS STRING))) ELSE {cast} END"
    )


def bind_layout(
    df: DataFrame,
    layout: Mapping[str, str] | None = None,
    *,
    landing_columns: bool = False,
    site_columns: bool = False,
) -> DataFrame:
    """Select the 23 declared raw columns by name, in declared order, typed.

    ``layout`` maps the source's column names to the canonical ones; columns
    it does not name must already carry canonical names. Extra source columns
    are dropped; a missing one is an error. ``site_columns`` adds the location
    and claimant ids, ``landing_columns`` the landing file and time.
    """
    by_canonical = {canon: src for src, canon in (layout or {}).items()}
    stored = {f.name: f.dataType for f in df.schema.fields}
    wanted = RAW_COLUMNS + (SITE_COLUMNS if site_columns else []) + (LANDING_COLUMNS if landing_columns else [])
    cols = []
    for name, declared in wanted:
        src = by_canonical.get(name, name)
        if src not in stored:
            raise ValueError(f"feed has no column {src!r} for {name!r}")
        cols.append(f"{_typed(f'`{src}`', declared, stored[src], name)} AS `{name}`")
    return df.selectExpr(*cols)


def _first_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The first line of each file, without reading on where a task holds nothing but a block of one file."""
    found: set[str] = set()
    for batch in batches:
        files, starts = batch.column("file").to_pylist(), batch.column("start").to_numpy()
        first = [i for i, file in enumerate(files) if starts[i] == 0 and not (file in found or found.add(file))]
        yield batch.take(pa.array(first, pa.int64())).select(["file", "value"])
        if batch.column("alone")[0].as_py():
            return


def _read_delimited(spark: SparkSession, source: str, layout: Mapping[str, str] | None, **columns: bool) -> DataFrame:
    """Delimited files, those with the same header read together and all combined by name.

    One job reads the headers of all files. Only full blocks are cut from a
    larger file, and nothing else fits into their tasks.
    """
    reader = (
        spark.read.option("header", True).option("inferSchema", False).option("enforceSchema", False)
        .option("mode", "FAILFAST").option("escape", '"')
    )
    lines = spark.read.text(source).selectExpr(
        "_metadata.file_path AS file", "_metadata.file_block_start AS start",
        "_metadata.file_block_start + _metadata.file_block_length < _metadata.file_size AS alone", "value",
    )
    by_header: dict[str, list[str]] = {}
    for file, header in lines.mapInArrow(_first_lines, "file string, value string").collect():  # a row for each file
        by_header.setdefault(header, []).append(unquote(file))
    if not by_header:
        raise ValueError(f"no delimited files in {source!r}")
    parts = [bind_layout(reader.csv(files), layout, **columns) for files in by_header.values()]
    return reduce(DataFrame.unionByName, parts)


def read_feed(
    spark: SparkSession,
    source: str,
    *,
    fmt: str = "parquet",
    layout: Mapping[str, str] | None = None,
    landing_columns: bool = False,
    site_columns: bool = False,
) -> DataFrame:
    """Read a raw feed from files or a catalog table, bound by column name.

    ``fmt`` is ``parquet``, ``csv`` (delimited with a header row; every field
    read as text, then cast) or ``table`` (``source`` is a catalog table name).
    Values are unchanged, including the text ``NULL`` in text columns. Each
    delimited file may have its own column order.
    """
    if fmt == "table":
        df = spark.table(source)
    elif fmt == "csv":
        return _read_delimited(spark, source, layout, landing_columns=landing_columns, site_columns=site_columns)
    elif fmt == "parquet":
        df = spark.read.parquet(source)
    else:
        raise ValueError(f"unknown feed format {fmt!r}")
    return bind_layout(df, layout, landing_columns=landing_columns, site_columns=site_columns)
