"""Pack tokenized documents into sequences of a fixed length, best fit first.

* Pieces of over a third of a sequence go at most two to a sequence: the
  longest is matched with the longest that still fits beside it.
* Shorter pieces, longest first, go where they leave the smallest gap.

Pieces of equal length can stand in for each other, so this is planned on the
count of pieces of each length over all documents, however they are dealt to
tasks. Texts are tokenized once and their ids stored; each piece then finds its
place by its length and its rank among those of that length, so that no ids are
shuffled.
"""

from __future__ import annotations

import functools
import re
import sys
from array import array
from collections.abc import Iterator
from urllib.parse import unquote

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from casualty.sources.tables import materialize, new_run_folder

CAPACITY = 1024
END_OF_TEXT = 2
#: Chunks of text whose ids a tokenizer remembers.
REMEMBERED = 700_000
#: Ids that a task gathers before it hands them on.
HELD_IDS = 1_000_000
#: Tokenizing tasks whose first ranks, one for each length, are broadcast together.
RANKED_TASKS = 1_000
#: A space before anything but white space always starts a new token, and so does a line feed between others.
_SPLIT, _RUN = re.compile(r"\x20(?=\S)"), re.compile(r"\x20(?!\S)")
_LINES = re.compile(r"(?<=\S)\n(?=\S)")
_MARKS = ".,;:!?"


def byte_letters() -> list[str]:
    """The character that stands for each byte in a byte-level vocabulary.

    Printable Latin-1 characters stand for themselves, the others take the code points from 256 on.
    """
    shown = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return [chr(b if b in shown else next(others)) for b in range(256)]


class ChunkedTokenizer:
    """Ids of whole texts by a byte-level BPE tokenizer file, remembering the chunks between spaces."""

    def __init__(self, path: str) -> None:
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.merge, self.letters = self.tokenizer.model.tokenize, byte_letters()
        self.known: dict[str, bytes] = {}

    def ids(self, text: str) -> bytes:
        """Little-endian unsigned 32-bit ids, without special tokens added."""
        if not text:
            return b""
        first, *rest = _SPLIT.split(text) if _RUN.search(text) else text.split(" ")
        found = list(map(self.known.get, rest))
        if None in found:
            for i, ids in enumerate(found):
                if ids is None:
                    found[i] = self._learn(rest[i])
        return self._lines(first) + b"".join(found)

    def _learn(self, chunk: str) -> bytes:
        ids = self.known.get(chunk)
        if ids is None:
            ids = self._lines(" " + chunk)
            if len(self.known) >= REMEMBERED:
                self.known.clear()
            if len(chunk) < 64:
                self.known[chunk] = ids
        return ids

    def _lines(self, chunk: str) -> bytes:
        if "\n" not in chunk:
            return self._word(chunk)
        return self._word("\n").join(map(self._word, _LINES.split(chunk)))

    def _word(self, chunk: str) -> bytes:
        """A run of letters, with or without a space before and marks after it, needs no splitting."""
        word = chunk.rstrip(_MARKS)
        if not word.removeprefix(" ").isalpha():
            return self._pack(self.tokenizer.encode(chunk, add_special_tokens=False).ids)
        ids = self.known.get(word[1:]) if word[0] == " " else None
        ids = self._merged(word) if ids is None else ids
        return ids + self._merged(chunk[len(word) :]) if len(word) < len(chunk) else ids

    def _merged(self, token: str) -> bytes:
        return self._pack([t.id for t in self.merge("".join([self.letters[b] for b in token.encode()]))])

    @staticmethod
    def _pack(ids: list[int]) -> bytes:
        return array("I", ids).tobytes() if sys.byteorder == "little" else np.array(ids, "<u4").tobytes()


@functools.lru_cache(maxsize=1)
def shared_tokenizer(path: str) -> ChunkedTokenizer:
    """One tokenizer for all tasks of a worker process, so that later ones find the chunks that earlier ones met."""
    return ChunkedTokenizer(path)


def plan_packing(counts: dict[int, int], capacity: int = CAPACITY) -> np.ndarray:
    """Rows (length, first rank, ranks, first sequence, offset), sorted, that place all pieces.

    The pieces of ``length`` ranked from ``first rank`` go to the sequences
    from ``first sequence`` on, one to each, at ``offset``.
    """
    left, used = {n: c for n, c in counts.items() if c}, dict.fromkeys(counts, 0)
    gaps: dict[int, list[tuple[int, int]]] = {}
    plan: list[tuple[int, int, int, int, int]] = []
    sequences = 0

    def place(length: int, count: int, first: int, offset: int) -> None:
        plan.append((length, used[length], count, first, offset))
        used[length] += count
        left[length] -= count

    large = sorted((n for n in left if 3 * n > capacity), reverse=True)
    for n in large:
        while left[n]:
            mate = next((m for m in large if m <= min(n, capacity - n) and left[m] > (m == n)), None)
            count = left[n] if mate is None else left[n] // 2 if mate == n else min(left[n], left[mate])
            place(n, count, sequences, 0)
            if mate is not None:
                place(mate, count, sequences, n)
            gaps.setdefault(capacity - n - (mate or 0), []).append((sequences, count))
            sequences += count
    for n in sorted((n for n in left if 3 * n <= capacity), reverse=True):
        while left[n]:
            gap = min((g for g, runs in gaps.items() if g >= n and runs), default=None)
            if gap is None:  # new sequences, each filled with as many as it takes
                each = min(capacity // n, left[n])
                count = left[n] // each
                for k in range(each):
                    place(n, count, sequences, k * n)
                gaps.setdefault(capacity - each * n, []).append((sequences, count))
                sequences += count
                continue
            first, count = gaps[gap].pop()
            some = min(count, left[n])
            if some < count:
                gaps[gap].append((first + some, count - some))
            place(n, some, first, capacity - gap)
            gaps.setdefault(gap - n, []).append((first, some))
    return np.array(sorted(plan), np.int64).reshape(-1, 5)


def place_pieces(lengths: np.ndarray, capacity: int = CAPACITY) -> tuple[np.ndarray, np.ndarray]:
    """Sequence (numbered from 0) and offset of each piece; sequences are filled gapless from offset 0."""
    values, counts = np.unique(lengths, return_counts=True)
    plan = plan_packing(dict(zip(values.tolist(), counts.tolist(), strict=True)), capacity)
    order = np.argsort(lengths, kind="stable")
    placed = np.empty((2, len(lengths)), np.int64)
    # sorted by length and rank, the plan's rows cover the pieces one after the other
    within = np.arange(len(lengths)) - np.repeat(np.cumsum(plan[:, 2]) - plan[:, 2], plan[:, 2])
    placed[:, order] = np.repeat(plan[:, 3], plan[:, 2]) + within, np.repeat(plan[:, 4], plan[:, 2])
    return placed[0], placed[1]


def pack_documents(
    documents: DataFrame, tokenizer: str, *, text: str = "text", capacity: int = CAPACITY, end: int = END_OF_TEXT
) -> DataFrame:
    """Tokenize, cut and pack documents: a row per piece with piece, start, length, ids, sequence_id and offset.

    ``ids`` holds little-endian unsigned 32-bit token ids, closed by ``end``.
    A document of more than ``capacity`` ids is cut into full pieces from its
    end, so only its first piece may be shorter. A null text is empty. Columns
    of the documents stay, but for the text and those named as added ones.
    Sequences are numbered from 0. An empty table stays empty.
    """
    spark = documents.sparkSession
    added = {"piece": "integer", "start": "long", "length": "long", "ids": "binary", "sequence_id": "long", "offset": "long"}
    kept = [f.name for f in documents.schema.fields if f.name != text and f.name.lower() not in added]
    schema = documents.select(*kept).schema
    for name, kind in added.items():
        schema = schema.add(name, kind)

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Pieces with the task as sequence_id, and the rank among the task's pieces of that length as offset."""
        tokens, last = shared_tokenizer(tokenizer), np.array([end], "<u4").tobytes()
        task, ranks = TaskContext.get().partitionId(), [0] * (capacity + 1)
        types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64()]
        for batch in batches:
            owners = batch.select(range(len(kept)))
            pieces: list[tuple[int, int, int, int, bytes, int, int]] = []
            held = 0

            def cut() -> pa.RecordBatch:
                rows, *columns = (pa.array(c, t) for c, t in zip(zip(*pieces, strict=True), types, strict=True))
                return pa.RecordBatch.from_arrays([*owners.take(rows).columns, *columns], names=schema.names)

            for row, value in enumerate(batch.column(len(kept))):
                ids = tokens.ids(value.as_py() or "") + last
                n = len(ids) // 4
                start, stop, number = 0, n % capacity or min(n, capacity), 0
                while start < n:
                    length = stop - start
                    pieces.append((row, number, start, length, ids[4 * start : 4 * stop], task, ranks[length]))
                    ranks[length] += 1
                    start, stop, number = stop, stop + capacity, number + 1
                held += n
                if held >= HELD_IDS:
                    yield cut()
                    pieces, held = [], 0
            if pieces:
                yield cut()

    path = f"{new_run_folder(spark, 'token-ids')}/data"
    documents.select(*kept, text).mapInArrow(tokenize, schema).write.option("compression", "zstd").parquet(path)
    stored = spark.read.schema(schema).parquet(path)

    earlier = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    counts = stored.groupBy(F.col("sequence_id").alias("task"), "length").agg(F.count("*").alias("n"), F.first("_metadata.file_path").alias("file"))
    ranked = materialize(counts.withColumn("first", F.coalesce(F.sum("n").over(earlier), F.lit(0))), "piece-ranks")
    totals = ranked.groupBy("length").agg(F.sum("n").alias("n"), F.max("task").alias("task")).collect()  # a row per length
    plan = spark.sparkContext.broadcast(plan_packing({r.length: r.n for r in totals}, capacity))

    @F.arrow_udf("struct<sequence_id: long, offset: long>")
    def place(length: pa.Array, rank: pa.Array) -> pa.Array:
        sizes, firsts, _, sequences, offsets = plan.value.T
        rank = rank.to_numpy()
        at = np.searchsorted(sizes << 48 | firsts, length.to_numpy() << 48 | rank, "right") - 1
        return pa.StructArray.from_arrays([pa.array(sequences[at] + rank - firsts[at]), pa.array(offsets[at])], ["sequence_id", "offset"])

    def placed(first: int) -> DataFrame:
        """The pieces of some tasks, read from the files that these wrote."""
        own = materialize(ranked.where(F.col("task").between(first, first + RANKED_TASKS - 1)), "some-ranks")
        files = [unquote(r.file) for r in own.select("file").distinct().collect()]
        some = (spark.read.schema(schema).parquet(*files) if files else stored).select(F.struct("*").alias("row"))
        # at most a row per length for each of these tasks
        ranks = F.broadcast(own.select("task", "length", "first"))
        joined = some.join(ranks, (F.col("row.sequence_id") == F.col("task")) & (F.col("row.length") == F.col("length")))
        found = joined.select("row", place("length", F.col("first") + F.col("row.offset")).alias("place"))
        return found.select(*(F.col("row")[n].alias(n) for n in schema.names[:-2]), "place.sequence_id", "place.offset")

    tasks = max((r.task for r in totals), default=0) + 1
    if tasks <= RANKED_TASKS:
        return placed(0)
    path = f"{new_run_folder(spark, 'packed')}/data"
    for first in range(0, tasks, RANKED_TASKS):  # so that the ranks of only so many tasks are held at a time
        placed(first).write.mode("append").option("compression", "zstd").parquet(path)
    return spark.read.schema(schema).parquet(path)
