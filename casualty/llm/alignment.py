"""Align two tokenizations of the same texts: which tokens overlap, and where both end together.

Every document is tokenized by a byte-level and by a piece vocabulary, and each
token gets the bytes it covers. As-of merges, keyed by document, find for every
token's start the token of the other side that covers it; both directions
together are all overlaps. Where tokens of both sides end at the same byte, a
group ends. How often two ids overlap in the whole corpus tells which ids
correspond to each other.
"""

from __future__ import annotations

import functools
import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from casualty.llm.packing import ChunkedTokenizer, byte_letters
from casualty.sources.tables import materialize, new_run_folder

#: Characters of text that are aligned together; a longer text is aligned by itself.
ALIGNED_CHARACTERS = 1_000_000
#: Chunks of text whose pieces are remembered.
REMEMBERED = 300_000
#: Counts of at most so many id pairs are sent to every task; more are joined by a shuffle.
BROADCAST_PAIRS = 1_000_000
_CHUNK = re.compile(r"(?<=[^\x20])\x20")


class Side:
    """A tokenizer's ids for whole texts, and the bytes that each id stands for."""

    def __init__(self, path: str) -> None:
        if path.endswith(".model"):
            from sentencepiece import SentencePieceProcessor

            self.pieces = SentencePieceProcessor(model_file=path)
            names = [self.pieces.id_to_piece(i) for i in range(self.pieces.get_piece_size())]
            units = [bytes([int(n[3:5], 16)]) if self.pieces.is_byte(i) else n.replace("▁", " ").encode() for i, n in enumerate(names)]
            # unless a piece runs past the end of a word, words with the space before them are encoded alike anywhere
            self.apart = not any(re.search("[^▁]▁", n) for n in names)
            self.known = {"": np.array([self.pieces.piece_to_id("▁")], "<u4").tobytes()}
            self.ids = self._piece_ids
        else:
            tokens = ChunkedTokenizer(path)
            tokens.tokenizer.encode_special_tokens = True
            value = {c: bytes([b]) for b, c in enumerate(byte_letters())}
            names = sorted(tokens.tokenizer.get_vocab().items(), key=lambda x: x[1])
            units = [b"".join([value.get(c, c.encode()) for c in n]) for n, _ in names]
            self.ids = lambda text: tokens.ids(" " + text)
        self.units = pa.array(units, pa.binary())
        self.lengths = np.array([len(u) for u in units])

    def _piece_ids(self, text: str) -> bytes:
        if not self.apart:
            return np.array(self.pieces.encode(text), "<u4").tobytes()
        chunks = text.split(" ") if "  " not in text and text[0] != " " else _CHUNK.split(text)
        found = list(map(self.known.get, chunks))
        if None in found:
            for i, ids in enumerate(found):
                if ids is None:
                    found[i] = np.array(self.pieces.encode(chunks[i]), "<u4").tobytes()
                    if len(self.known) < REMEMBERED and len(chunks[i]) < 64:
                        self.known[chunks[i]] = found[i]
        return b"".join(found)


@functools.lru_cache(maxsize=2)
def shared_side(path: str) -> Side:
    """One tokenizer for all tasks of a worker process."""
    return Side(path)


def _tokens(side: Side, texts: list[str | None]) -> tuple[pd.DataFrame, np.ndarray]:
    """Tokens in order with their id, document and first byte, and which documents' bytes are a space and the text.

    Positions run on through all documents.
    """
    ids = [side.ids(t) if t else b"" for t in texts]
    flat = np.frombuffer(b"".join(ids), "<u4").astype(np.int64)
    document = np.repeat(np.arange(len(texts)), [len(i) // 4 for i in ids])
    length = side.lengths[flat]
    tokens = pd.DataFrame({"document": document, "at": np.cumsum(length) - length, "id": flat})
    ends = np.cumsum(np.bincount(document, length, len(texts)).astype(np.int64))
    joined = side.units.take(pa.array(flat)).buffers()[2]
    joined = joined.to_pybytes() if joined else b""
    spelt = [joined[start:end] for start, end in zip([0, *ends], ends, strict=False)]
    return tokens, np.array([bool(t) and own == b" " + t.encode() for t, own in zip(texts, spelt, strict=True)], bool)


def overlaps(a: pd.DataFrame, b: pd.DataFrame) -> pd.DataFrame:
    """Rows (document, a, b): the ids of all tokens of the two sides that share a byte."""
    covered = pd.merge_asof(a, b.rename(columns={"id": "b"}), on="at", by="document").rename(columns={"id": "a"})
    begun = a.assign(began=a["at"]).rename(columns={"id": "a"})
    covering = pd.merge_asof(b, begun, on="at", by="document").rename(columns={"id": "b"})
    # tokens that start together are found in both directions
    return pd.concat([covered, covering[covering["began"] < covering["at"]]])[["document", "a", "b"]]


def _ends_together(at: np.ndarray, length: np.ndarray, ends: np.ndarray) -> np.ndarray:
    own = at + length
    return ends[np.minimum(np.searchsorted(ends, own), len(ends) - 1)] == own if len(ends) else np.zeros(len(own), bool)


def align(a_side: Side, b_side: Side, texts: list[str | None]) -> dict[str, pa.Array]:
    """Per text: token, group and link counts, the digest of its groups, and its overlapping id pairs with their counts."""
    n = len(texts)
    (a, a_same), (b, b_same) = _tokens(a_side, texts), _tokens(b_side, texts)
    exact = [t if same else None for t, same in zip(texts, a_same & b_same, strict=True)]
    if exact != texts:  # a text that one side cannot spell has no tokens
        a, b = _tokens(a_side, exact)[0], _tokens(b_side, exact)[0]
    links = overlaps(a, b)

    a_length, b_length = a_side.lengths[a["id"]], b_side.lengths[b["id"]]
    a_last = _ends_together(a["at"].to_numpy(), a_length, b["at"].to_numpy() + b_length)
    b_last = _ends_together(b["at"].to_numpy(), b_length, a["at"].to_numpy() + a_length)
    # all ids as text in the order of their groups, a's before b's, each with the sign that follows it
    group = np.concatenate([2 * (np.cumsum(a_last) - a_last), 2 * (np.cumsum(b_last) - b_last) + 1])
    sign = np.concatenate([np.where(a_last, 1, 0), np.where(b_last, 2, 0)])
    order = np.argsort(group, kind="stable")
    shown = _shown(max(len(a_side.units), len(b_side.units)))
    written = shown.take(pa.array((np.concatenate([a["id"], b["id"]]) + sign * (len(shown) // 3))[order]))
    offsets, data = np.frombuffer(written.buffers()[1], np.int32), memoryview(written.buffers()[2] or b"").cast("B")
    n_a, n_b = np.bincount(a["document"], minlength=n), np.bincount(b["document"], minlength=n)
    stop = np.concatenate([[0], np.cumsum(n_a + n_b)])
    digests = [hashlib.sha256(data[offsets[i] : offsets[j] - 1]).hexdigest() if j > i else "" for i, j in zip(stop[:-1], stop[1:], strict=True)]

    document, pair = links["document"].to_numpy(), (links["b"].to_numpy() << 32) | links["a"].to_numpy()
    order = np.lexsort((pair, document))
    document, pair = document[order], pair[order]
    first = np.flatnonzero(np.concatenate([[True], (document[1:] != document[:-1]) | (pair[1:] != pair[:-1])])) if len(pair) else np.empty(0, np.int64)
    times = np.diff(np.append(first, len(pair)))
    lists = pa.array(np.concatenate([[0], np.cumsum(np.bincount(document[first], minlength=n))]), pa.int32())
    return {
        "n_a": pa.array(n_a), "n_b": pa.array(n_b),
        "n_groups": pa.array(np.bincount(a["document"][a_last], minlength=n)),
        "n_links": pa.array(np.bincount(document, minlength=n)),
        "groups_sha256": pa.array(digests, pa.string()),
        "pairs": pa.ListArray.from_arrays(lists, pa.array(pair[first])),
        "times": pa.ListArray.from_arrays(lists, pa.array(times)),
    }


@functools.lru_cache(maxsize=1)
def _shown(ids: int) -> pa.Array:
    """Every id in decimal, followed by a comma, by a bar and by a semicolon."""
    return pa.array([f"{i}{sign}" for sign in ",|;" for i in range(ids)])


def align_documents(documents: DataFrame, byte_tokenizer: str, piece_tokenizer: str, *, text: str = "text") -> DataFrame:
    """Add n_a, n_b, n_groups, n_links, groups_sha256, n_best and count_sum to every document, in place of its text.

    A is the byte-level vocabulary, given a space before the text; B is the
    piece vocabulary, which adds one. Special tokens within texts are plain
    text. ``n_links`` counts the pairs of tokens that share a byte. A pair of
    ids counts as often as the corpus links it; ``count_sum`` adds this up over
    a document's links, and ``n_best`` counts the links whose pair is the most
    frequent one of its B id, ties included. ``groups_sha256`` is the digest of
    the ids by group. Texts that are null, empty, or that a vocabulary
    cannot spell byte by byte have no tokens: all counts are 0 and the digest
    is empty. Repeated rows count each; columns named as added ones are replaced.
    """
    spark = documents.sparkSession
    added = "n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, pairs array<long>, times array<long>"
    schema = StructType.fromDDL(added)
    names = {*schema.names, "n_best", "count_sum", "aligned_row"}
    kept = [c for c in documents.columns if c != text and c.lower() not in names]
    numbered = documents.select(*kept, F.monotonically_increasing_id().alias("aligned_row"), text)
    schema = StructType([*numbered.drop(text).schema, *schema])

    def aligned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sides = shared_side(byte_tokenizer), shared_side(piece_tokenizer)
        for batch in batches:
            owners, texts, at = batch.select(range(len(kept) + 1)), batch.column(len(kept) + 1), 0
            while at < len(texts):
                first, some, held = at, [], 0
                while at < len(texts) and held < ALIGNED_CHARACTERS:
                    some.append(texts[at].as_py())
                    held += len(some[-1] or "")
                    at += 1
                yield pa.RecordBatch.from_arrays([*owners.slice(first, len(some)).columns, *align(*sides, some).values()], names=schema.names)

    path = f"{new_run_folder(spark, 'alignments')}/data"
    numbered.mapInArrow(aligned, schema).write.option("compression", "zstd").parquet(path)
    stored = spark.read.schema(schema).parquet(path)

    linked = stored.select("aligned_row", F.expr("inline(arrays_zip(pairs, times))")).withColumnRenamed("pairs", "pair")
    counts = materialize(linked.groupBy("pair").agg(F.sum("times").alias("count")), "pair-counts")
    b = F.shiftright("pair", 32)
    highest = counts.groupBy(b.alias("b")).agg(F.max("count").alias("highest"))  # a row for each id of the vocabulary
    judged = counts.join(F.broadcast(highest), b == F.col("b")).select(F.col("pair").alias("of"), "count", (F.col("count") == F.col("highest")).cast("long").alias("best"))
    few = counts.count() <= BROADCAST_PAIRS
    sums = (
        linked.join(F.broadcast(judged) if few else judged, F.col("pair") == F.col("of"))
        .groupBy("aligned_row").agg(F.sum(F.col("times") * F.col("best")).alias("n_best"), F.sum(F.col("times") * F.col("count")).alias("count_sum"))
    )
    rows = stored.drop("pairs", "times").join(sums, "aligned_row", "left").drop("aligned_row")
    return rows.fillna(0, ["n_best", "count_sum"])
