"""Keep every claim's history from a stream of its versions.

Each batch first adds its rows to the stored changes, in buckets of claims,
and then rewrites the history of the buckets it touched from their changes.
Both may be repeated: rows that are stored twice change no history. So a
batch that was cut short is done again after a restart, and nothing is lost
or counted twice. A batch costs as much as the buckets it touches hold, so
land changes in few large batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from casualty.operators.claim_versions import history
from casualty.schemas import CLAIM_VERSION_COLUMNS, CLAIM_VERSION_SCHEMA


def store_changes(versions: DataFrame, path: str, buckets: int) -> None:
    """Add versions to the changes stored under ``path``, and renew the histories of their claims."""
    spark = versions.sparkSession
    bucketed = versions.withColumn("bucket", F.pmod(F.hash("claim_nbr"), F.lit(buckets)))
    bucketed.repartition("bucket").write.mode("append").partitionBy("bucket").parquet(f"{path}/changes")
    touched = [r.bucket for r in bucketed.select("bucket").distinct().collect()]
    if touched:
        changes = spark.read.parquet(f"{path}/changes").where(F.col("bucket").isin(touched))
        renewed = history(changes).withColumn("bucket", F.pmod(F.hash("claim_nbr"), F.lit(buckets)))
        renewed.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("bucket").parquet(f"{path}/history")


def start_history_stream(
    spark: SparkSession, landing: str, path: str, checkpoint: str, *, buckets: int = 32, max_files_per_trigger: int | None = None
) -> StreamingQuery:
    """Process every file landed since the last run, then stop. Keep ``buckets`` as it was for a stored history."""
    reader = spark.readStream.schema(CLAIM_VERSION_SCHEMA).option("maxFileAge", "36500d")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    versions = reader.parquet(landing).select(*(name for name, _ in CLAIM_VERSION_COLUMNS))
    writer = versions.writeStream.foreachBatch(lambda batch, _: store_changes(batch, path, buckets))
    return writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()


def read_history(spark: SparkSession, path: str) -> DataFrame:
    """The stored history: a row per claim version with the days it held."""
    return spark.read.parquet(f"{path}/history").drop("bucket")
