"""Toxicity scores from confirmed toxic examples and unlabelled text.

Most toxic documents of a corpus carry no label, so text without one is
neither clean nor toxic: it is a mixture. The classifiers are trained by
non-negative positive-unlabelled learning. With p the share of toxic text, the
risk over clean text is that over unlabelled text less p times that over the
toxic examples; where that estimate turns negative the classifier has begun to
memorize the unlabelled sample, and the step is undone instead.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casualty.sources.tables import materialize

_WORD = re.compile(r"[^\W\d_]+")


def word_hashes(text: str | None) -> np.ndarray:
    """Sorted 64-bit hashes of the distinct lower-case words of the whole text."""
    words = set(_WORD.findall((text or "").lower()))
    return np.sort(np.array([xxhash.xxh64_intdigest(w.encode()) for w in words], np.uint64))


class Classifier:
    """Averaged linear classifiers over the presence of words."""

    def __init__(self, features: np.ndarray, weights: np.ndarray, bias: np.ndarray) -> None:
        self.features, self.weights, self.bias = features, weights, bias

    def score(self, text: str | None) -> float:
        """Between 0 and 1; higher where toxic text is likelier. A text without words scores as the bias says."""
        found = np.isin(self.features, word_hashes(text), assume_unique=True)
        return float(np.mean(1 / (1 + np.exp(-np.clip(self.weights[:, found].sum(axis=1) + self.bias, -30, 30)))))


def _rows(documents: list[np.ndarray], features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Row and column of each feature present."""
    owner = np.repeat(np.arange(len(documents)), [len(d) for d in documents])
    flat = np.concatenate([np.empty(0, np.uint64), *documents])
    at = np.minimum(np.searchsorted(features, flat), max(0, len(features) - 1))
    hit = features[at] == flat if len(features) else np.zeros(len(flat), bool)
    return owner[hit], at[hit]


def train(
    toxic: list[np.ndarray],
    unlabelled: list[np.ndarray],
    prior: float,
    *,
    members: int = 3,
    steps: int = 400,
    rate: float = 0.1,
    decay: float = 2e-3,
    deviations: float = 4.0,
) -> Classifier:
    """Fit ``members`` logistic classifiers on documents given as word hashes.

    Features are the words that toxic examples hold more often than unlabelled
    text does, by ``deviations`` standard deviations of chance and in three
    examples at least. Each member trains on its own resampling. Without toxic
    examples every text scores close to 0.
    """
    words, counts = np.unique(np.concatenate([np.empty(0, np.uint64), *toxic]), return_counts=True)
    share = counts / max(1, len(toxic))
    elsewhere = np.bincount(_rows(unlabelled, words)[1], minlength=len(words)) / max(1, len(unlabelled))
    chance = np.sqrt((elsewhere + 1 / max(1, len(unlabelled))) / max(1, len(toxic)))
    features = words[(counts >= 3) & (share - elsewhere >= deviations * chance)]
    if not toxic or not unlabelled or not len(features):
        return Classifier(np.empty(0, np.uint64), np.zeros((1, 0)), np.full(1, -8.0))
    (prow, pcol), (urow, ucol) = _rows(toxic, features), _rows(unlabelled, features)
    prior = min(max(prior, 1e-4), 0.9)
    fitted, rng = [], np.random.default_rng(17)
    for _ in range(members):
        pw = np.bincount(rng.integers(len(toxic), size=len(toxic)), minlength=len(toxic)) / len(toxic)
        uw = np.bincount(rng.integers(len(unlabelled), size=len(unlabelled)), minlength=len(unlabelled)) / len(unlabelled)
        theta = np.zeros(len(features) + 1)
        theta[-1] = np.log(prior / (1 - prior))
        first, second = np.zeros_like(theta), np.zeros_like(theta)
        for step in range(1, steps + 1):
            zp = np.bincount(prow, theta[pcol], len(toxic)) + theta[-1]
            zu = np.bincount(urow, theta[ucol], len(unlabelled)) + theta[-1]
            clean_risk = uw @ np.logaddexp(0, zu) - prior * (pw @ np.logaddexp(0, zp))
            sp, su = pw / (1 + np.exp(-zp)), uw / (1 + np.exp(-zu))
            # slopes of the risk by each document's output: toxic examples as toxic, and the estimate over clean text
            gp, gu = (prior * (sp - pw) - prior * sp, su) if clean_risk >= 0 else (prior * sp, -su)
            slope = np.append(np.bincount(pcol, gp[prow], len(features)) + np.bincount(ucol, gu[urow], len(features)), gp.sum() + gu.sum())
            slope[:-1] += decay * theta[:-1] * prior
            first, second = 0.9 * first + 0.1 * slope, 0.999 * second + 0.001 * slope**2
            theta -= rate * first / (1 - 0.9**step) / (np.sqrt(second / (1 - 0.999**step)) + 1e-8)
        fitted.append(theta)
    fitted = np.array(fitted)
    return Classifier(features, fitted[:, :-1], fitted[:, -1])


def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    *,
    key: str = "doc_id",
    text: str = "text",
    toxic: str = "toxic",
    most_toxic: int = 6_000,
    most_unlabelled: int = 12_000,
    most_words: int = 20_000,
    prior: float | None = None,
) -> Classifier:
    """Train on a hash-chosen sample of at most ``most_toxic`` and ``most_unlabelled`` documents, one for each key.

    Of their words only the ``most_words`` reach the driver that toxic
    examples hold more often than other text, by the widest margin.

    ``labels`` has a row (key, toxic) per labelled document. Unlabelled text
    is drawn from all ``documents``, whatever their label. ``prior``, the
    share of toxic text, defaults to the share among the labelled ones.
    """
    known = labels.where(F.col(key).isNotNull() & F.col(toxic).isNotNull()).select(key, F.col(toxic).cast("int").alias("sign"))
    if prior is None:
        prior = known.agg(F.avg("sign")).first()[0] or 0.0
    spark, order = documents.sparkSession, F.xxhash64(F.col(key).cast("string"), F.lit(5))
    ids = documents.where(F.col(key).isNotNull()).select(key).distinct()
    examples = ids.join(known.where("sign = 1").select(key), key, "left_semi")
    picked = examples.orderBy(order).limit(most_toxic).withColumn("sign", F.lit(1)).unionAll(ids.orderBy(order).limit(most_unlabelled).withColumn("sign", F.lit(0)))

    def hashed(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            yield pd.DataFrame({"sign": frame["sign"], "of": frame["of"], "words": [word_hashes(t).view(np.int64) for t in frame[text]]})

    # the sample's ids are bounded by the two limits, so every task can hold them
    rows = documents.select(key, text).join(F.broadcast(picked), key).select("sign", F.col(key).cast("string").alias("of"), text)
    sample = materialize(rows.mapInPandas(hashed, "sign int, of string, words array<long>").groupBy("sign", "of").agg(F.min("words").alias("words")), "toxicity-sample")
    n = {r.sign: r.n for r in sample.groupBy("sign").agg(F.count("*").alias("n")).collect()}
    counts = sample.select("sign", F.explode("words").alias("word")).groupBy("word").agg(F.count_if(F.expr("sign = 1")).alias("toxic"), F.count_if(F.expr("sign = 0")).alias("other"))
    telling = counts.where("toxic >= 3").withColumn("lead", F.col("toxic") / max(1, n.get(1, 0)) - F.col("other") / max(1, n.get(0, 0)))
    telling = telling.where("lead > 0").orderBy(F.desc("lead"), "word").limit(most_words)
    words = np.sort(np.array([r.word for r in telling.select("word").collect()], np.int64).view(np.uint64))
    shared = spark.sparkContext.broadcast(words)

    def kept(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            yield pd.DataFrame({"sign": frame["sign"], "words": [np.intersect1d(np.asarray(w, np.int64).view(np.uint64), shared.value, True).tobytes() for w in frame["words"]]})

    # in one order, however rows arrive, so that the same documents always give the same scores
    found = sorted(sample.select("sign", "words").mapInPandas(kept, "sign int, words binary").collect(), key=lambda r: bytes(r["words"]))
    sets = {s: [np.frombuffer(r["words"], np.uint64) for r in found if r["sign"] == s] for s in (0, 1)}
    return train(sets[1], sets[0], prior)


def score_toxicity(documents: DataFrame, model: Classifier, *, text: str = "text", name: str = "score") -> DataFrame:
    """Add ``name`` (0 to 1) to each document, in place of a column of that name; null and empty texts get the score of a text without words."""
    shared = documents.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def scored(texts: pd.Series) -> pd.Series:
        return pd.Series([shared.value.score(t) for t in texts], dtype="float64")

    return documents.withColumn(name, scored(F.col(text)))
