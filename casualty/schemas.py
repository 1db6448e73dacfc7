"""Column layouts of the raw feed, the staged feed, the stages and the fact."""

from __future__ import annotations

from pyspark.sql import types as T

# The raw feed's 23 declared columns, in declared order, with their declared types.
RAW_COLUMNS: list[tuple[str, str]] = [
    ("pol_nbr", "string"),
    ("insrd_name", "string"),
    ("insrd_addr_1", "string"),
    ("insrd_city", "string"),
    ("insrd_st", "string"),
    ("insrd_zip", "decimal(38,0)"),
    ("eff_dt", "string"),
    ("exp_dt", "string"),
    ("asl", "decimal(38,1)"),
    ("class_cd", "decimal(38,0)"),
    ("wrt_prem", "decimal(38,0)"),
    ("ern_prem", "string"),
    ("pol_type", "string"),
    ("claim_nbr", "string"),
    ("acc_dt", "string"),
    ("rpt_dt", "string"),
    ("clm_status", "string"),
    ("loss_type", "string"),
    ("pd_indem", "decimal(38,1)"),
    ("case_rsv", "decimal(38,1)"),
    ("pd_alae", "decimal(38,1)"),
    ("total_alae", "decimal(38,1)"),
    ("recovery_amt", "decimal(38,1)"),
]

# Landing metadata that travels with each extract row.
LANDING_COLUMNS: list[tuple[str, str]] = [("src_file", "string"), ("loaded_at", "timestamp")]

# Insured location and claimant, which some carriers' feeds carry as well.
SITE_COLUMNS: list[tuple[str, str]] = [("loc_nbr", "string"), ("clmt_nbr", "string")]

# Personal data; never selected past the reader.
PERSONAL_COLUMNS = ("insrd_name", "insrd_addr_1", "insrd_city")

# Successive valuations of claims, as a claim system lands them.
CLAIM_VERSION_COLUMNS: list[tuple[str, str]] = [
    ("claim_nbr", "string"), ("version_no", "bigint"), ("action", "string"), ("valued_on", "date"),
    ("pol_nbr", "string"), ("asl", "decimal(38,1)"), ("acc_dt", "string"), ("clm_status", "string"),
    ("pd_indem", "decimal(38,1)"), ("case_rsv", "decimal(38,1)"), ("pd_alae", "decimal(38,1)"),
    ("total_alae", "decimal(38,1)"), ("recovery_amt", "decimal(38,1)"), *LANDING_COLUMNS,
]

STAGED_COLUMNS: list[tuple[str, str]] = [
    ("carrier_code", "string"),
    ("submission_id", "string"),
    ("eval_date", "date"),
    ("policy_id", "string"),
    ("claim_id", "string"),
    ("location_id", "string"),
    ("claimant_id", "string"),
    ("state", "string"),
    ("zip_cd", "string"),
    ("asl_normalized", "string"),
    ("class_cd", "string"),
    ("policy_eff_date", "date"),
    ("policy_exp_date", "date"),
    ("acc_date", "date"),
    ("rpt_date", "date"),
    ("top", "string"),
    ("clm_status_raw", "string"),
    ("tol", "string"),
    ("wprem", "bigint"),
    ("pd_indem", "decimal(38,2)"),
    ("case_rsv", "decimal(38,2)"),
    ("recovery_amt", "decimal(38,2)"),
    ("p_alae_raw", "decimal(38,2)"),
    ("i_alae_raw", "decimal(38,2)"),
]

# Column order of the policy-enriched stage.
POLICY_STAGE_ORDER = [
    "carrier_code", "submission_id", "eval_date", "policy_id", "claim_id", "location_id",
    "claimant_id", "policy_eff_date", "policy_exp_date", "state", "zip_cd", "terr",
    "asl_normalized", "class_cd", "mcg", "sub", "cov", "year", "qtr", "acc_year", "acc_qtr",
    "rep_year", "rep_qtr", "top", "clm_status_raw", "tol", "exp_ind", "exp_base", "expo",
    "wexpo", "wprem", "prem", "policy_size_band", "pd_indem", "case_rsv", "recovery_amt",
    "p_alae_raw", "i_alae_raw", "acc_date", "rpt_date",
]

CLAIM_STAGE_ORDER = POLICY_STAGE_ORDER + [
    "tl_paid_indem", "tl_inc_indem", "p_alae", "i_alae", "tl_paid_ulae", "tl_inc_ulae",
    "claim_status", "status_date", "i_occs", "p_occs",
]

BANDED_STAGE_ORDER = CLAIM_STAGE_ORDER + ["sol"]

FLAGGED_STAGE_ORDER = BANDED_STAGE_ORDER + ["qc_flag"]

# The fact's 43 columns in order, with types.
FACT_COLUMNS: list[tuple[str, str]] = [
    ("carrier_code", "string"),
    ("submission_id", "string"),
    ("eval_date", "date"),
    ("policy_id", "string"),
    ("location_id", "string"),
    ("claim_id", "string"),
    ("claimant_id", "string"),
    ("policy_eff_date", "date"),
    ("policy_exp_date", "date"),
    ("policy_size_band", "string"),
    ("st", "string"),
    ("sub", "string"),
    ("terr", "string"),
    ("zip_cd", "string"),
    ("mcg", "string"),
    ("class", "string"),
    ("year", "int"),
    ("qtr", "int"),
    ("acc_year", "int"),
    ("acc_qtr", "int"),
    ("rep_year", "int"),
    ("rep_qtr", "int"),
    ("top", "string"),
    ("cov", "string"),
    ("exp_ind", "boolean"),
    ("exp_base", "string"),
    ("tol", "string"),
    ("sol", "string"),
    ("claim_status", "string"),
    ("status_date", "date"),
    ("wprem", "bigint"),
    ("prem", "decimal(38,3)"),
    ("expo", "decimal(38,0)"),
    ("wexpo", "decimal(38,0)"),
    ("tl_paid_indem", "bigint"),
    ("tl_inc_indem", "bigint"),
    ("p_alae", "bigint"),
    ("i_alae", "bigint"),
    ("tl_paid_ulae", "bigint"),
    ("tl_inc_ulae", "bigint"),
    ("p_occs", "int"),
    ("i_occs", "int"),
    ("qc_flag", "string"),
]

FACT_ORDER = [name for name, _ in FACT_COLUMNS]

# The fact is stored partitioned by these columns.
FACT_PARTITIONS = ("carrier_code", "submission_id", "year")


def ddl(columns: list[tuple[str, str]]) -> str:
    return ", ".join(f"`{name}` {kind}" for name, kind in columns)


_SIMPLE_TYPES = {
    "string": T.StringType(),
    "date": T.DateType(),
    "timestamp": T.TimestampType(),
    "int": T.IntegerType(),
    "bigint": T.LongType(),
    "boolean": T.BooleanType(),
}


def data_type(kind: str) -> T.DataType:
    """The Spark type of a type name used in these layouts (no session needed)."""
    if kind.startswith("decimal("):
        precision, scale = kind[len("decimal("):-1].split(",")
        return T.DecimalType(int(precision), int(scale))
    return _SIMPLE_TYPES[kind]


def struct(columns: list[tuple[str, str]]) -> T.StructType:
    return T.StructType([T.StructField(name, data_type(kind), True) for name, kind in columns])


RAW_SCHEMA = struct(RAW_COLUMNS)
LANDED_SCHEMA = struct(RAW_COLUMNS + LANDING_COLUMNS)
CLAIM_VERSION_SCHEMA = struct(CLAIM_VERSION_COLUMNS)
STAGED_SCHEMA = struct(STAGED_COLUMNS)
FACT_SCHEMA = struct(FACT_COLUMNS)
