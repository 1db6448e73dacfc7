"""Submissions of the fact as delimited files, for recipients outside the warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casualty.schemas import FACT_ORDER, FACT_SCHEMA

#: Quotes are doubled, as spreadsheets do; a missing value is nothing at all and an empty text a pair of quotes.
_FORMAT = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
#: Text may hold line breaks, so a file is read as a whole; this keeps each one small.
ROWS_PER_FILE = 500_000
#: What the reader takes a missing value for, to tell it from an empty text: a code point that no text holds.
_MISSING = "\uffff"


def export_submissions(fact: DataFrame, folder: str) -> None:
    """Write the fact as delimited files, one set under ``folder`` for each submission.

    Each file has a header with all fact columns. Sets of submissions that
    ``fact`` does not hold stay as they are.
    """
    (
        fact.select(*FACT_ORDER, F.col("submission_id").alias("submission"))
        .write.mode("overwrite").partitionBy("submission")
        .options(**_FORMAT, nullValue="", emptyValue='""', partitionOverwriteMode="dynamic", maxRecordsPerFile=ROWS_PER_FILE)
        .csv(folder)
    )


def read_submissions(spark: SparkSession, folder: str) -> DataFrame:
    """The exported rows with the fact's column types; text that does not fit them is an error."""
    reader = spark.read.schema(FACT_SCHEMA).options(
        **_FORMAT, nullValue=_MISSING, emptyValue="", multiLine=True, enforceSchema=False, mode="FAILFAST"
    )
    return reader.csv(f"{folder}/submission=*").select(*FACT_ORDER)
