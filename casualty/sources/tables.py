"""The stored GL fact: a Parquet table partitioned by carrier, submission and year.

Writing a run replaces exactly the partitions of that run's carrier and
submission (``INSERT OVERWRITE ... PARTITION (carrier_code=..., submission_id=...)``),
leaving other submissions untouched, so a rerun is idempotent. Reading
back names the partitions wanted, so only their folders are listed and read.
"""

from __future__ import annotations

import hashlib
import uuid
from urllib.parse import unquote

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from casualty.config import RunConfig
from casualty.schemas import FACT_COLUMNS, FACT_ORDER, FACT_PARTITIONS, FACT_SCHEMA, ddl


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared folder for intermediate tables.

    ``spark.checkpoint.dir`` when the session names one, else the SQL
    warehouse folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir")
    return root.rstrip("/")


def new_run_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder under the shared root for one run's outputs."""
    return f"{shared_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Compute ``df`` once and cut its lineage, for a result that several
    branches of a later plan read.

    With a checkpoint folder on the session this is ``checkpoint()``; without
    one, ``df`` is written as Parquet under a fresh folder of the shared root
    and read back. Either survives the loss of executors.
    """
    if df.sparkSession.sparkContext.getCheckpointDir():
        return df.checkpoint(eager=True)
    path = f"{new_run_folder(df.sparkSession, name)}/data"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _quote(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def fact_table(spark: SparkSession, path: str, name: str | None = None) -> str:
    """Register the stored fact at ``path`` as a catalog table and return its name.

    The table carries its own overwrite mode (dynamic: partitions are replaced
    when the write commits), whatever the session's settings. An entry of that
    name for another folder is replaced, together with the partitions it
    listed; the files of the other folder stay. A name that belongs to a view
    or to a table with files of its own is refused.
    """
    name = name or "gl_fact_" + hashlib.sha1(path.encode()).hexdigest()[:16]
    if spark.catalog.tableExists(name):
        if {r.key: r.value for r in spark.sql(f"SHOW TBLPROPERTIES {name}").collect()}.get("fact.folder") == path:
            return name
        kind = next(r.data_type for r in spark.sql(f"DESCRIBE TABLE EXTENDED {name}").collect() if r.col_name == "Type")
        if kind != "EXTERNAL":
            raise ValueError(f"{name} is no table over a fact's folder")
        spark.sql(f"DROP TABLE {name}")
    spark.sql(
        f"CREATE TABLE {name} ({ddl(FACT_COLUMNS)}) USING parquet "
        f"OPTIONS (partitionOverwriteMode 'dynamic') "
        f"PARTITIONED BY ({', '.join(FACT_PARTITIONS)}) LOCATION {_quote(path)} TBLPROPERTIES ('fact.folder' = {_quote(path)})"
    )
    if _stored_files(spark, path):
        spark.sql(f"MSCK REPAIR TABLE {name}")
    return name


def _stored_files(spark: SparkSession, path: str) -> set[str]:
    """The data files in a folder; none where it does not exist yet."""
    try:
        return {unquote(file) for file in spark.read.schema(FACT_SCHEMA).parquet(path).inputFiles()}
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return set()
        raise


def store_fact(
    spark: SparkSession, fact: DataFrame, path: str, config: RunConfig, *, table: str | None = None
) -> str:
    """Replace one submission's rows in the stored fact at ``path``; returns the table name.

    Only ``fact``'s rows of ``config``'s carrier and submission are written.
    The new years replace the old ones when the write commits, so a run that
    fails leaves the stored rows as they were; then years that the new run no
    longer has are emptied. Other submissions stay as they are. ``table`` names the
    catalog table over ``path`` (derived from the path by default).
    """
    table = fact_table(spark, path, table)
    view = f"__fact_run_{uuid.uuid4().hex[:12]}"
    fact.createOrReplaceTempView(view)
    body = [n for n in FACT_ORDER if n not in FACT_PARTITIONS]
    columns = ", ".join(f"`{c}`" for c in body)
    run = f"carrier_code = {_quote(config.carrier_code)}, submission_id = {_quote(config.submission_id)}"
    own = f"{path}/carrier_code={config.carrier_code}/submission_id={config.submission_id}"
    before = _stored_files(spark, own)
    try:
        spark.sql(
            f"INSERT OVERWRITE TABLE {table} PARTITION ({run}, year) SELECT /*+ REBALANCE(`year`) */ {columns}, `year` FROM {view} "
            f"WHERE carrier_code = {_quote(config.carrier_code)} AND submission_id = {_quote(config.submission_id)}"
        )
        nothing = spark.createDataFrame([], fact.select(*body).schema)
        for year in {file.rpartition("/")[0] for file in before & _stored_files(spark, own)}:
            nothing.write.mode("overwrite").option("partitionOverwriteMode", "static").parquet(year)
    finally:
        spark.catalog.dropTempView(view)
    return table


def read_fact(spark: SparkSession, path: str, where: Column | None = None) -> DataFrame:
    """The stored fact in its own column order; ``where`` on partition columns prunes folders."""
    df = spark.read.schema(FACT_SCHEMA).parquet(path)
    if where is not None:
        df = df.where(where)
    return df.select(*FACT_ORDER)


def read_fact_partition(spark: SparkSession, path: str, carrier_code: str, submission_id: str, year: int) -> DataFrame:
    """One policy year of one submission, read from its partition folder only."""
    cond = (
        (F.col("carrier_code") == carrier_code)
        & (F.col("submission_id") == submission_id)
        & (F.col("year") == year)
    )
    return read_fact(spark, path, cond)


def store_calendar(spine: DataFrame, path: str, as_of) -> None:
    """Store the daily calendar beside the fact, under its as-of date.

    Only the partition of this as-of date is replaced.
    """
    (
        spine.withColumn("as_of", F.lit(as_of))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("as_of")
        .parquet(path)
    )
