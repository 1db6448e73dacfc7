"""Personal data in documents: fixed patterns, completed by a skip-chain conditional random field.

Patterns find e-mail addresses, IP addresses, card and phone numbers. They miss
later mentions in another form: a phone number without its country code, the
name part of an address, a card number with other separators. The random field
has a node for every number and every such mention. Neighbours in the text
share a chain potential, and distant mentions that repeat each other share a
skip potential; loopy message passing makes labels agree across the document.
Mentions that patterns found keep their label; others that repeat one of them
are added where the field is sure of a label. What a number looks like and what
stands beside it are hints of bounded weight: plain numbers, however common, do
not outweigh a repeat. The name part of an address such as support@... is no
mention of it where the documents use it as an ordinary word.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter, defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import ahocorasick
import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casualty.sources.tables import materialize

KINDS = ("email", "ip", "card", "phone")
LABELS = (*KINDS, "none")
NONE = len(KINDS)

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_DOTTED = re.compile(r"[0-9.]{7,}")
_IP = re.compile(r"[0-9]+(?:\.[0-9]+){3}")
_DIGITS = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
#: A number as people write it, with at most two separators between digits.
_NUMBER = re.compile(r"[0-9](?:[\x20().-]{0,2}[0-9]){6,}")

#: The most that a mention's shape, and each neighbour, can weigh for or against a label (log scale).
SHAPE_HINT, CHAIN_HINT = 1.5, 0.5

#: A word of its own, and the share of documents from which on it is an ordinary one.
_WORD = re.compile(r"(?<![\w.@-])[A-Za-z]{5,}(?![\w@-])")
ORDINARY = 0.001


class Span(NamedTuple):
    kind: int
    start: int
    end: int


def _emails(text: str) -> Iterator[tuple[int, int]]:
    free, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > free and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            yield start, domain.end()
            free = domain.end()
        at = text.find("@", max(free, at + 1))


def _ips(text: str) -> Iterator[tuple[int, int]]:
    for run in _DOTTED.finditer(text):
        if run[0].count(".") >= 3:
            for m in _IP.finditer(text, *run.span()):
                if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in m[0].split(".")):
                    yield m.span()


def digits_of(text: str) -> str:
    return "".join([c for c in text if "0" <= c <= "9"])


def passes_luhn(digits: str) -> bool:
    """Whether the check digit of a card number fits."""
    values = [int(d) for d in reversed(digits)]
    return (sum(values[::2]) + sum(sum(divmod(2 * v, 10)) for v in values[1::2])) % 10 == 0


def pattern_spans(text: str) -> list[Span]:
    """Leftmost non-overlapping matches of each kind, by start and then kind; a match that fails its test is dropped."""
    found = [Span(0, *s) for s in _emails(text)] + [Span(1, *s) for s in _ips(text)]
    for m in _DIGITS.finditer(text):
        if m.end() - m.start() >= 12 and 12 <= len(d := digits_of(m[0])) <= 19 and passes_luhn(d):
            found.append(Span(2, *m.span()))
    if "+" in text:
        found += [Span(3, *m.span()) for m in _PHONE.finditer(text) if 9 <= len(digits_of(m[0])) <= 15]
    return sorted(found, key=lambda s: (s.start, s.kind, s.end))


def mentions(text: str, names: set[str]) -> Iterator[tuple[int, int]]:
    """Where any of the names stands by itself, found in one pass over the text."""
    if not names:
        return
    found = ahocorasick.Automaton()
    for name in names:
        found.add_word(name, name)
    found.make_automaton()
    apart = lambda c, marks: not (c.isalnum() or c in marks)
    free = dict.fromkeys(names, 0)
    for last, name in found.iter(text):
        start, end = last + 1 - len(name), last + 1
        if start >= free[name] and (not start or apart(text[start - 1], "_.@-")) and (end == len(text) or apart(text[end], "_@-")):
            free[name] = end
            yield start, end


class Field:
    """The nodes and edges of one document's random field."""

    def __init__(self, text: str, base: list[Span], ordinary: frozenset[str] = frozenset(), near: int = 40) -> None:
        taken = sorted((s.start, s.end) for s in base)
        starts, reach = [s for s, _ in taken], np.maximum.accumulate([0, *(e for _, e in taken)]).tolist()
        free = lambda a, b: reach[bisect_left(starts, b)] <= a  # no base span overlaps
        nodes = [*base, *(Span(NONE, *m.span()) for m in _NUMBER.finditer(text) if free(*m.span()))]
        names = {text[s.start : s.end].split("@")[0] for s in base if s.kind == 0}
        names = {n for n in names if len(n) >= 5 and re.search("[A-Za-z]", n) and n.lower() not in ordinary}
        nodes += [Span(NONE, *s) for s in mentions(text, names) if free(*s)]
        self.nodes = sorted(set(nodes), key=lambda s: (s.start, s.end, s.kind))
        self.shapes = [self.shape(text[s.start : s.end]) for s in self.nodes]
        self.chain = [(i, i + 1) for i in range(len(self.nodes) - 1) if self.nodes[i + 1].start - self.nodes[i].end <= near]
        last: dict[str, int] = {}
        self.skip = []
        for i, s in enumerate(self.nodes):  # each mention is tied to the one before it, so ties grow with the mentions only
            for key in self.keys(text[s.start : s.end]):
                if key in last:
                    self.skip.append((last[key], i))
                last[key] = i

    @staticmethod
    def shape(value: str) -> tuple[int, bool, bool, bool]:
        return min(len(digits_of(value)), 20), "@" in value, "+" in value, value.count(".") >= 3

    @staticmethod
    def keys(value: str) -> set[str]:
        """What makes two mentions similar: the same name part, or the same last seven digits or more."""
        if not re.search(r"[A-Za-z]", value):
            return {digits_of(value)[-7:]}
        return {value.lower().split("@")[0]}


class Potentials:
    """Log potentials of the field: by shape and label, and by the labels of tied nodes."""

    def __init__(self, shapes: dict, chain: np.ndarray, skip: np.ndarray, ordinary: frozenset[str] = frozenset(), smooth: float = 0.5) -> None:
        self.ordinary = ordinary
        self.shapes = {k: np.maximum(np.log((v + smooth) / (v + smooth).max()), -SHAPE_HINT) for k, v in shapes.items()}
        self.unseen = np.zeros(len(LABELS))
        self.chain, self.skip = self._ties(chain, 50 * smooth).clip(-CHAIN_HINT, CHAIN_HINT), self._ties(skip, smooth)

    @staticmethod
    def _ties(pairs: np.ndarray, smooth: float) -> np.ndarray:
        """How much likelier a pair of labels is than by chance; repeats of a value share its label unless seen otherwise."""
        joint = (pairs + pairs.T) / 2 + smooth / len(LABELS)
        joint /= joint.sum()
        return np.log(joint) - np.log(joint.sum(1))[:, None] - np.log(joint.sum(0))[None]


def observe(texts: Iterator[str | None]) -> Iterator[tuple[str, int, int, int]]:
    """Counts to train from: (what, key, label, label or 0), with patterns as the labels.

    Unlabelled mentions tied to a labelled one are what the field is to
    decide, so they count for nothing. Words count once a document, but for
    the name parts of its own addresses.
    """
    for text in texts:
        base = pattern_spans(text or "")
        field = Field(text or "", base)
        names = {text[s.start : s.end].split("@")[0].lower() for s in base if s.kind == 0}
        yield "documents", "", 0, 0
        for word in {w.lower() for w in _WORD.findall(text or "")} - names:
            yield "word", word, 0, 0
        kinds = [s.kind for s in field.nodes]
        unsure = {i for pair in field.skip for i in pair if kinds[i] == NONE and any(kinds[j] != NONE for j in pair)}
        for i, shape in enumerate(field.shapes):
            if i not in unsure:
                yield "shape", repr(shape), kinds[i], 0
        for what, ties in (("chain", field.chain), ("skip", field.skip)):
            for i, j in ties:
                if i not in unsure and j not in unsure:
                    yield what, "", kinds[i], kinds[j]


def fit_field(documents: DataFrame, *, text: str = "text") -> Potentials:
    """Learn the potentials from all documents."""

    def counted(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:  # each batch by itself, as the words of a whole task may be too many to hold
            counts = Counter(observe(frame[text]))
            yield pd.DataFrame([(*k, n) for k, n in counts.items()], columns=["what", "shape", "a", "b", "n"])

    seen = documents.select(text).mapInPandas(counted, "what string, shape string, a int, b int, n long")
    shapes: dict = defaultdict(lambda: np.zeros(len(LABELS)))
    ties = {"chain": np.zeros((len(LABELS),) * 2), "skip": np.eye(len(LABELS)) * 100}  # to begin with, repeats agree
    summed = materialize(seen.groupBy("what", "shape", "a", "b").agg(F.sum("n").alias("n")), "field-counts")
    least = max(3, ORDINARY * sum(r.n for r in summed.where("what = 'documents'").collect()))
    ordinary = set()
    # a row for each shape, pair of labels and ordinary word
    for what, shape, a, b, n in summed.where((F.col("what") != "documents") & ((F.col("what") != "word") | (F.col("n") >= least))).collect():
        if what == "word":
            ordinary.add(shape)
        elif what == "shape":
            shapes[shape][a] += n
        else:
            ties[what][a, b] += n
    return Potentials(dict(shapes), ties["chain"], ties["skip"], frozenset(ordinary))


def marginals(field: Field, potentials: Potentials, rounds: int = 20) -> np.ndarray:
    """Label probabilities of each node by loopy belief propagation; nodes that patterns found are fixed."""
    own = np.array([potentials.shapes.get(repr(s), potentials.unseen) for s in field.shapes])
    for i, s in enumerate(field.nodes):
        if s.kind != NONE:
            own[i] = np.where(np.arange(len(LABELS)) == s.kind, 0.0, -50.0)
    ties = [(i, j, potentials.chain) for i, j in field.chain] + [(i, j, potentials.skip) for i, j in field.skip]
    if not ties:
        return np.exp(own) / np.exp(own).sum(1, keepdims=True)
    a, b = np.array([t[:2] for t in ties]).T
    source, target = np.concatenate([a, b]), np.concatenate([b, a])
    tie = np.concatenate([np.array([t[2] for t in ties])] * 2)  # symmetric, so one serves both ways
    back = np.roll(np.arange(len(source)), len(a))
    sent = np.zeros((len(source), len(LABELS)))
    for _ in range(rounds):
        total = own.copy()
        np.add.at(total, target, sent)
        new = np.logaddexp.reduce((total[source] - sent[back])[:, :, None] + tie, axis=1)
        new -= np.logaddexp.reduce(new, axis=1, keepdims=True)
        done = np.abs(new - sent).max() < 1e-4
        sent = (new + sent) / 2
        if done:
            break
    total = own.copy()
    np.add.at(total, target, sent)
    return np.exp(total - np.logaddexp.reduce(total, axis=1, keepdims=True))


def find_spans(text: str | None, potentials: Potentials, sure: float = 0.9) -> list[dict]:
    """All spans of a text by start and kind; ``base`` marks those that patterns found."""
    base = pattern_spans(text or "")
    spans = [(*s, True) for s in base]
    if base:  # without a labelled mention there is nothing to agree with
        field = Field(text, base, potentials.ordinary)
        if len(field.nodes) > len(base):
            known = set().union(*(field.keys(text[s.start : s.end]) for s in base))
            chance = marginals(field, potentials)
            for i, s in enumerate(field.nodes):
                kind = int(chance[i].argmax())
                if s.kind == NONE and kind != NONE and chance[i, kind] >= sure and known & field.keys(text[s.start : s.end]):
                    spans.append((kind, s.start, s.end, False))
    spans.sort(key=lambda s: (s[1], s[0], s[2]))
    return [{"kind": KINDS[k], "start": a, "end": b, "base": known} for k, a, b, known in spans]


def find_personal_data(documents: DataFrame, potentials: Potentials, *, text: str = "text") -> DataFrame:
    """Add ``spans``: kind, start, end (code points, end exclusive) and base of all personal data.

    Null and empty texts have none. A column named spans is replaced.
    """
    shared = documents.sparkSession.sparkContext.broadcast(potentials)
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("base", pa.bool_())]))

    @F.arrow_udf("array<struct<kind: string, start: long, end: long, base: boolean>>")
    def found(texts: pa.Array) -> pa.Array:
        return pa.array([find_spans(t.as_py(), shared.value) for t in texts], kind)

    return documents.withColumn("spans", found(F.col(text)))


def mask_personal_data(documents: DataFrame, potentials: Potentials, *, text: str = "text") -> DataFrame:
    """Replace every span of personal data by its kind in brackets, such as ``[email]``; overlapping spans become one."""
    shared = documents.sparkSession.sparkContext.broadcast(potentials)

    def masked(value: str | None) -> str | None:
        out, free = [], 0
        for s in find_spans(value, shared.value):
            if s["start"] >= free:
                out += [value[free : s["start"]], f"[{s['kind']}]"]
            free = max(free, s["end"])
        return "".join([*out, value[free:]]) if out else value

    @F.arrow_udf("string")
    def mask(texts: pa.Array) -> pa.Array:
        return pa.array([masked(t.as_py()) for t in texts], pa.string())

    return documents.withColumn(text, mask(F.col(text)))
