"""The continuous fact build equals the batch build across waves of files and restarts."""

from __future__ import annotations

import datetime as dt
import glob
import os
import time

from pyspark.sql import functions as F

from casualty.config import RunConfig
from casualty.operators.fact import build_stages
from casualty.sources.feed import read_feed
from casualty.sources.lookups import Lookups
from casualty.sources.tables import new_run_folder, read_fact
from casualty.streaming.fact_stream import start_fact_stream
from tests.compare import differences


def test_stream_matches_batch_after_restarts(spark, data_dir):
    source = str(data_dir / "odd" / "gl_feed.parquet")
    run = new_run_folder(spark, "test-stream")
    landing, sink, checkpoint = f"{run}/landing", f"{run}/fact", f"{run}/checkpoint"
    feed = spark.read.parquet(source)
    cut = dt.datetime(2023, 1, 1)
    config, lookups = RunConfig(), Lookups.defaults(spark)
    # Two waves of landed files; the feed itself holds repeated and resent rows, which must be kept.
    waves = [feed.where(F.col("loaded_at") < F.lit(cut)), feed.where(F.col("loaded_at") >= F.lit(cut))]
    for wave in waves:
        wave.repartition(3).write.mode("append").parquet(landing)
        start_fact_stream(spark, landing, sink, checkpoint, config, lookups, max_files_per_trigger=2).awaitTermination()
    # A restart with nothing new adds nothing.
    start_fact_stream(spark, landing, sink, checkpoint, config, lookups).awaitTermination()
    streamed = [tuple(r) for r in read_fact(spark, sink).collect()]
    batch = [tuple(r) for r in build_stages(read_feed(spark, source), config, lookups).fact.collect()]
    assert len(streamed) == len(batch)
    assert not differences(streamed, batch)


def test_files_with_old_modification_times_are_read(spark, data_dir):
    run = new_run_folder(spark, "test-late")
    landing, sink, checkpoint = f"{run}/landing", f"{run}/fact", f"{run}/checkpoint"
    feed = spark.read.parquet(str(data_dir / "sf0.001" / "gl_feed.parquet")).limit(200)
    for days in (0, 30, 0):
        known = set(glob.glob(f"{landing}/*.parquet"))
        feed.coalesce(1).write.mode("append").parquet(landing)
        for file in set(glob.glob(f"{landing}/*.parquet")) - known:
            os.utime(file, (time.time() - days * 86_400,) * 2)
        start_fact_stream(spark, landing, sink, checkpoint, RunConfig(), Lookups.defaults(spark)).awaitTermination()
    per_file = build_stages(feed, RunConfig(), Lookups.defaults(spark)).fact.count()
    assert read_fact(spark, sink).count() == 3 * per_file > 0
