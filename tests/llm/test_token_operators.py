"""Packing by concatenation and the alignment of two vocabularies, against plain tokenizers and brute force."""

from __future__ import annotations

import hashlib
import os
from collections import Counter

import numpy as np
import pytest

from casualty.llm import alignment, windows

COLUMNS = "doc_id long, text string, start string, ids int, pairs string, kept string"
BYTES, PIECES = (os.path.join(os.environ["TOKENIZER_DIR"], n) for n in ("byte_bpe_50k.json", "piece_bpe_32k.model"))
# Invented texts; the other columns clash with names that the operators add, but for the last.
TEXTS = [
    "one two three", "one two three", "  two  spaces  ", " a", "é 漢字 ▁ piece mark", "tab\tand\nlines\r\n", "<|endoftext|> <s> </s>", None, "",
    "naïve façade — “quoted” 12,345.67", "a " * 3000 + "b", "🙂🙂  x　y", "x" * 300, " ", "\x00 nul", "don't  it's\n\n\n  'tis",
]


@pytest.fixture(scope="module")
def texts(spark):
    return spark.createDataFrame([(i if i != 3 else None, t, "s", i, "p", f"k{i}") for i, t in enumerate(TEXTS)], COLUMNS).repartition(3)


def test_windows_hold_all_tokens_in_order(spark, texts, monkeypatch):
    from tokenizers import Tokenizer

    monkeypatch.setattr(windows, "SUMMED_TASKS", 2)
    plain = Tokenizer.from_file(BYTES)
    rows = windows.pack_windows(texts, BYTES, window=64).collect()
    assert set(rows[0].asDict()) == {"doc_id", "pairs", "kept", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"}
    for i, text in enumerate(TEXTS):
        own = sorted((r for r in rows if r.kept == f"k{i}"), key=lambda r: r.start)
        ids = [*plain.encode(text or "", add_special_tokens=False).ids, 1]
        assert np.frombuffer(b"".join(r.ids for r in own), "<u4").tolist() == ids
        assert [r.start for r in own] == np.cumsum([0, *(r.length for r in own)])[:-1].tolist()
        assert {r.doc_tokens for r in own} == {len(ids)}
    filled = sorted((r.sequence_id, r.offset, r.length) for r in rows)
    at = 0
    for sequence, offset, length in filled:  # one line without gaps, cut every 64 tokens
        assert (sequence, offset) == divmod(at, 64) and offset + length <= 64
        at += length
    assert windows.pack_windows(texts.limit(0), BYTES).count() == 0


@pytest.mark.parametrize("broadcast", [0, 10**6])
def test_alignment_equals_brute_force(spark, texts, monkeypatch, broadcast):
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    monkeypatch.setattr(alignment, "BROADCAST_PAIRS", broadcast)
    monkeypatch.setattr(alignment, "ALIGNED_CHARACTERS", 40)
    byte_level, pieces = Tokenizer.from_file(BYTES), SentencePieceProcessor(model_file=PIECES)
    byte_level.encode_special_tokens = True
    value = {c: b for b, c in enumerate(alignment.byte_letters())}

    def tokens(text):
        a = [(i, bytes(value[c] for c in byte_level.id_to_token(i))) for i in byte_level.encode(" " + text, add_special_tokens=False).ids]
        b = [(i, bytes([int(p[3:5], 16)]) if pieces.is_byte(i) else p.replace("▁", " ").encode()) for i in pieces.encode(text) for p in [pieces.id_to_piece(i)]]
        return (a, b) if text and all(b"".join(u for _, u in side) == b" " + text.encode() for side in (a, b)) else ([], [])

    def spans(side):
        ends = np.cumsum([len(u) for _, u in side]).tolist()
        return [(i, e - len(u), e) for (i, u), e in zip(side, ends, strict=True)]

    expected, links, counts = {}, {}, Counter()
    for i, text in enumerate(TEXTS):
        a, b = map(spans, tokens(text or ""))
        links[i] = [(x, y) for x, s, e in a for y, t, f in b if s < f and t < e] if len(a) < 2000 else [
            (x, y) for n, (x, s, e) in enumerate(a) for y, t, f in b[max(0, n - 5) : n + 5] if s < f and t < e]
        counts.update(links[i])
        cuts = sorted({e for *_, e in a} & {e for *_, e in b})
        inside = lambda side, lo, hi: ",".join(str(x) for x, _, e in side if lo < e <= hi)
        listed = ";".join(f"{inside(a, lo, hi)}|{inside(b, lo, hi)}" for lo, hi in zip([0, *cuts], cuts, strict=False)) if len(a) < 2000 else None
        expected[i] = [len(a), len(b), len(cuts), len(links[i]), hashlib.sha256(listed.encode()).hexdigest() if listed else listed]
    highest = Counter()
    for (_, y), n in counts.items():
        highest[y] = max(highest[y], n)
    rows = {int(r.kept[1:]): r for r in alignment.align_documents(texts, BYTES, PIECES).collect()}
    assert len(rows) == len(TEXTS) and expected[4][0] == 0 < expected[6][0]
    for i, r in rows.items():
        assert [r.n_a, r.n_b, r.n_groups, r.n_links] == expected[i][:4], TEXTS[i]
        assert expected[i][4] is None or r.groups_sha256 == expected[i][4], TEXTS[i]
        assert (r.n_best, r.count_sum) == (sum(counts[p] == highest[p[1]] for p in links[i]), sum(counts[p] for p in links[i]))
    assert alignment.align_documents(texts.limit(0), BYTES, PIECES).count() == 0


def test_pieces_of_chunks_equal_those_of_whole_texts():
    side = alignment.Side(PIECES)
    rng = np.random.default_rng(8)
    for _ in range(3000):
        text = "".join(rng.choice([*"   ab,.\n\tThe1é漢", "ing", "🙂"], rng.integers(1, 12)))
        assert np.frombuffer(side.ids(text), "<u4").tolist() == side.pieces.encode(text), repr(text)
