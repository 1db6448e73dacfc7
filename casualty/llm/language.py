"""Languages of a document as a mixture, by expectation maximisation over letter trigrams.

Each language is a distribution over hashed trigrams. A document is taken as
drawn from a mixture of them: expectation shares each trigram out among the
languages, maximisation makes the shares the new proportions. From the best single
language on, another is added as long as the likelihood gains more than the
penalty for one more proportion (Bayesian information criterion).
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BUCKETS = 1 << 15
UNKNOWN = "und"


@functools.cache
def _letters() -> np.ndarray:
    """Whether each code point is a letter."""
    return np.array([chr(c).isalpha() for c in range(0x110000)])


def trigrams(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Hash buckets of the letter trigrams of a whole text, and how often each occurs; runs of other characters are a gap."""
    points = np.frombuffer((text or "").lower().encode("utf-32-le", "surrogatepass"), "<u4")
    letter = _letters()[points]
    keep = letter.copy()
    keep[1:] |= letter[:-1]  # of a run of others, the first stands for all
    points = np.where(letter, points, 0)[keep]
    if not letter.any():
        return np.empty(0, np.int64), np.empty(0, np.int64)
    points = np.concatenate([[0], points, [0]]).astype(np.uint32)
    mixed = (points[:-2] * np.uint32(0x9E3779B1) ^ points[1:-1] * np.uint32(0x85EBCA6B)) + points[2:] * np.uint32(0xC2B2AE35)
    mixed = (mixed ^ mixed >> np.uint32(15)) * np.uint32(0x2C1B3C6D) >> np.uint32(17)
    counts = np.bincount(mixed, minlength=BUCKETS)
    found = np.flatnonzero(counts)
    return found, counts[found]


class Languages:
    """Trigram probabilities (bucket x language) of the languages learned."""

    def __init__(self, names: list[str], counts: np.ndarray, smooth: float = 0.1) -> None:
        self.names = names
        self.chance = ((counts + smooth) / (counts + smooth).sum(1, keepdims=True)).T.copy()

    def mixture(self, text: str | None, *, rounds: int = 50, overlap: int = 3) -> dict[str, float]:
        """Proportion of each language in the text, the set of them chosen by penalised likelihood.

        Trigrams overlap, so only one in ``overlap`` counts as evidence. Empty without letters.
        """
        found, counts = trigrams(text)
        if not len(found) or not self.names:
            return {}
        chance, total = self.chance[found], counts.sum()
        penalty = np.log(max(total, 2)) * overlap / 2

        def fit(kept: np.ndarray) -> tuple[np.ndarray, float]:
            own, share = chance[:, kept], np.full(len(kept), 1 / len(kept))
            for _ in range(rounds if len(kept) > 1 else 0):
                new = share * ((counts / (own @ share)) @ own) / total
                done = np.abs(new - share).max() < 1e-3
                share = new
                if done:
                    break
            return share, float(counts @ np.log(own @ share))

        kept = np.array([(counts @ np.log(chance)).argmax()])
        share, fits = fit(kept)
        while len(kept) < len(self.names):
            # what each language would add per unit of its share, given what the chosen ones explain
            gain = (counts / (chance[:, kept] @ share)) @ chance
            gain[kept] = -np.inf
            more = np.append(kept, gain.argmax())
            mixed, better = fit(more)
            if better - fits <= penalty:
                break
            kept, share, fits = more, mixed, better
        return dict(zip([self.names[k] for k in kept], share.tolist(), strict=True))


def fit_languages(documents: DataFrame, *, key: str = "doc_id", text: str = "text", lang: str = "lang", most: int = 3_000) -> Languages:
    """Learn each language from about ``most`` labelled documents, or all if it has fewer, chosen by a hash of their key."""
    labelled = documents.where(F.col(key).isNotNull() & F.col(lang).isNotNull())
    rates = labelled.groupBy(F.col(lang).alias("of")).agg((F.lit(most) / F.count("*")).alias("rate"))
    chance = F.shiftrightunsigned(F.xxhash64(F.col(key).cast("string"), F.lit(7)), 11) * F.lit(2.0**-53)
    # a row per language, and the model holds them all anyway
    picked = labelled.join(F.broadcast(rates), F.col(lang) == F.col("of")).where(chance < F.col("rate"))

    def counted(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals: dict[str, np.ndarray] = {}
        for frame in frames:
            for name, value in zip(frame[lang], frame[text], strict=True):
                buckets, counts = trigrams(value)
                totals.setdefault(name, np.zeros(BUCKETS, np.int64))[buckets] += counts
        for name, counts in totals.items():
            buckets = np.flatnonzero(counts)
            yield pd.DataFrame({"lang": name, "bucket": buckets, "n": counts[buckets]})

    counts_by_language = picked.select(lang, text).mapInPandas(counted, "lang string, bucket int, n long")
    sums = counts_by_language.groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas()
    names = sorted(sums["lang"].unique())
    counts = np.zeros((len(names), BUCKETS))
    counts[np.searchsorted(names, sums["lang"]) if names else [], sums["bucket"]] = sums["n"]
    return Languages(names, counts)


def predict_mixture(documents: DataFrame, model: Languages, *, text: str = "text") -> DataFrame:
    """Add ``languages`` (proportion by language), ``lang_pred`` (the largest) and ``score`` (its proportion).

    A text that is null or has no letters gets no languages, ``und`` and 0.
    Of languages with equal proportions the last by name is taken.
    Columns of these names are replaced.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("map<string, double>")
    def mixed(texts: pa.Array) -> pa.Array:
        return pa.array([list(shared.value.mixture(t.as_py()).items()) for t in texts], pa.map_(pa.string(), pa.float64()))

    ranked = F.expr("array_max(transform(map_entries(languages), x -> struct(x.value AS share, x.key AS name)))")
    return documents.withColumn("languages", mixed(F.col(text))).withColumns({
        "lang_pred": F.coalesce(ranked["name"], F.lit(UNKNOWN)),
        "score": F.least(F.coalesce(ranked["share"], F.lit(0.0)), F.lit(1.0)),
    })
