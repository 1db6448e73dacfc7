"""Build the GL fact continuously as feed extracts land.

Extracts land as Parquet files in a folder. A Structured Streaming query
reads new files with the declared schema, turns each row into its fact row
(the same plan as the batch build: the lookups are static broadcast sides of
stream-static joins, and every row is handled on its own, so no state is
kept) and appends the rows to a partitioned Parquet table.

The file sink and the checkpoint together make each landed file count
exactly once: after a stop, a restart with the same checkpoint resumes at
the first file not yet committed, and readers of the sink only see files of
committed batches. Resent and repeated rows are kept, as in the batch build.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from casualty.config import RunConfig
from casualty.operators.fact import build_fact
from casualty.schemas import FACT_PARTITIONS, LANDED_SCHEMA
from casualty.sources.feed import bind_layout
from casualty.sources.lookups import Lookups


def start_fact_stream(
    spark: SparkSession,
    landing_dir: str,
    sink_path: str,
    checkpoint_path: str,
    config: RunConfig,
    lookups: Lookups,
    *,
    layout: Mapping[str, str] | None = None,
    source_schema=None,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Start the stream from ``landing_dir`` into the fact table at ``sink_path``.

    ``source_schema`` is the landed files' schema under their own column
    names (the declared raw schema plus landing metadata by default);
    ``layout`` maps those names to the canonical ones. With
    ``available_now`` the query processes every file present and stops;
    otherwise it runs on a ``processing_time`` trigger until stopped.
    """
    schema = source_schema or (LANDED_SCHEMA if layout is None else None)
    if schema is None:
        raise ValueError("source_schema is required with a layout")
    # a file may land with an old modification time, such as one copied from an archive; none is ever too old
    reader = spark.readStream.schema(schema).option("maxFileAge", "36500d")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    raw = bind_layout(reader.parquet(landing_dir), layout)
    fact = build_fact(raw, config, lookups)
    writer = (
        fact.writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", checkpoint_path)
        .partitionBy(*FACT_PARTITIONS)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start(sink_path)
