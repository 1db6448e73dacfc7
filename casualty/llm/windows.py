"""Pack tokenized documents by concatenation: all tokens in one line, cut every ``window`` of them.

Texts are tokenized once, and each task notes where in its own line a document
starts. The tasks' token totals, summed up, say where each task's line starts in
the common one. Then every document knows which windows it lies in, and is cut
only where one ends. No token ids are shuffled, and only the last window has room left.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from casualty.llm.packing import HELD_IDS, shared_tokenizer
from casualty.sources.tables import materialize, new_run_folder

WINDOW = 2048
END_OF_TEXT = 1
#: The starts of at most so many tasks' lines, 16 bytes each, are sent to every task; more are joined by a shuffle.
BROADCAST_TASKS = 2_000_000
#: Tasks whose totals are summed up together.
SUMMED_TASKS = 4_096


def line_starts(totals: DataFrame) -> DataFrame:
    """Add ``first``, the tokens of all tasks before, to rows of (task, tokens).

    Sums run within blocks of tasks and then over the blocks' totals, so that
    no task sorts them all.
    """
    blocks = totals.withColumn("block", F.expr(f"task DIV {SUMMED_TASKS}"))
    before = lambda *order: Window.partitionBy(*order[:-1]).orderBy(order[-1]).rowsBetween(Window.unboundedPreceding, -1)
    within = blocks.withColumn("within", F.coalesce(F.sum("tokens").over(before("block", "task")), F.lit(0)))
    sums = blocks.groupBy(F.col("block").alias("of")).agg(F.sum("tokens").alias("sum")).withColumn("all", F.lit(0))
    earlier = sums.select("of", F.coalesce(F.sum("sum").over(before("all", "of")), F.lit(0)).alias("earlier"))
    return within.join(earlier, F.col("block") == F.col("of")).select("task", (F.col("earlier") + F.col("within")).alias("first"))


def pack_windows(documents: DataFrame, tokenizer: str, *, text: str = "text", window: int = WINDOW, end: int = END_OF_TEXT) -> DataFrame:
    """Tokenize and pack documents: a row per piece with start, length, ids, doc_tokens, sequence_id and offset.

    ``ids`` holds little-endian unsigned 32-bit token ids; each document is
    closed by ``end``, which ``doc_tokens`` counts too. A document is cut only
    where a window ends. Sequences are numbered from 0 and full but for the
    last one. A null text is empty. Columns of the documents stay, but for the
    text and those named as added ones. Repeated rows are packed each. An
    empty table stays empty.
    """
    spark = documents.sparkSession
    added = {"start", "length", "ids", "doc_tokens", "sequence_id", "offset", "task", "place"}
    kept = [c for c in documents.columns if c != text and c.lower() not in added]
    schema = documents.select(*kept).schema.add("ids", "binary").add("doc_tokens", "long").add("task", "long").add("place", "long")

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Each document's ids and where they start in the task's line, in batches of a bounded number of ids."""
        tokens, last = shared_tokenizer(tokenizer), np.array([end], "<u4").tobytes()
        task, place = TaskContext.get().partitionId(), 0
        for batch in batches:
            owners, texts, at = batch.select(range(len(kept))), batch.column(len(kept)), 0
            while at < len(texts):
                first, found, held = at, [], 0
                while at < len(texts) and held < HELD_IDS:
                    found.append(tokens.ids(texts[at].as_py() or "") + last)
                    held += len(found[-1]) // 4
                    at += 1
                counts = np.array([len(ids) // 4 for ids in found])
                places = place + np.cumsum(counts) - counts
                place += held
                columns = [pa.array(found, pa.binary()), pa.array(counts), pa.array(np.full(len(found), task)), pa.array(places)]
                yield pa.RecordBatch.from_arrays([*owners.slice(first, len(found)).columns, *columns], names=schema.names)

    path = f"{new_run_folder(spark, 'token-lines')}/data"
    documents.select(*kept, text).mapInArrow(tokenize, schema).write.option("compression", "zstd").parquet(path)
    stored = spark.read.schema(schema).parquet(path)

    starts = materialize(line_starts(stored.groupBy("task").agg(F.sum("doc_tokens").alias("tokens"))), "line-starts")
    few = starts.count() <= BROADCAST_TASKS
    placed = stored.join(F.broadcast(starts) if few else starts, "task").withColumn("at", F.col("first") + F.col("place"))
    within = f"struct(w, greatest(w * {window} - at, 0L) AS a, least((w + 1) * {window} - at, doc_tokens) AS b)"
    cuts = f"transform(sequence(at DIV {window}, (at + doc_tokens - 1) DIV {window}), w -> {within})"
    piece = (
        "struct(c.a AS start, c.b - c.a AS length, substring(ids, CAST(4 * c.a + 1 AS INT), CAST(4 * (c.b - c.a) AS INT)) AS ids, "
        f"doc_tokens, c.w AS sequence_id, at + c.a - c.w * {window} AS offset)"
    )
    return placed.select(*kept, F.expr(f"inline(transform({cuts}, c -> {piece}))"))
