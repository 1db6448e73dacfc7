"""Small raw feeds built inside tests."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from casualty.schemas import RAW_SCHEMA

# Policy row P: a plain GL policy without a claim (made up for the tests).
POLICY = {
    "pol_nbr": "P1",
    "insrd_name": "Test Insured",
    "insrd_addr_1": "1 Test Street",
    "insrd_city": "Testville",
    "insrd_st": " ny ",
    "insrd_zip": Decimal("2134"),
    "eff_dt": "07/01/2025",
    "exp_dt": "2026-07-01",
    "asl": Decimal("17.1"),
    "class_cd": Decimal("91"),
    "wrt_prem": Decimal("12000"),
    "ern_prem": "",
    "pol_type": "mono",
    "claim_nbr": "NULL",
    "acc_dt": "NULL",
    "rpt_dt": "NULL",
    "clm_status": "NULL",
    "loss_type": "NULL",
    "pd_indem": None,
    "case_rsv": None,
    "pd_alae": None,
    "total_alae": None,
    "recovery_amt": None,
}

# Claim row K: policy P with one claim.
CLAIM = {
    **POLICY,
    "claim_nbr": "C1",
    "acc_dt": "2025-08-15",
    "rpt_dt": "2025-10-02",
    "clm_status": "clsd",
    "loss_type": "BI",
    "pd_indem": Decimal("4000.5"),
    "case_rsv": Decimal("1500.0"),
    "recovery_amt": Decimal("500.0"),
    "pd_alae": Decimal("100.5"),
    "total_alae": Decimal("250.4"),
}


def raw_feed(spark: SparkSession, rows: list[dict]) -> DataFrame:
    names = [f.name for f in RAW_SCHEMA.fields]
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], RAW_SCHEMA)


def variant(base: dict, **changes) -> dict:
    out = dict(base)
    for key, value in changes.items():
        if isinstance(value, (int, float)) and not isinstance(value, bool):
            value = Decimal(str(value))
        out[key] = value
    return out
