"""Toxicity: find toxic passages by the words that set toxic documents apart, and rate documents by them.

Each word gets the log-odds of toxic against other text, smoothed by a Dirichlet
prior in proportion to its overall frequency. A scan over a text then finds all
maximal-scoring segments in linear time. How high a segment scores by chance
follows an extreme-value distribution that depends on the length of the text;
what the segments score beyond that is summed, and a logistic curve fitted to
labelled documents turns the sum into a probability.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterflow.llm.common import set_aside, ship_modules

find_words = re.compile(r"\w+").findall
# Lengths of the word beginnings that count like words, so that inflected and altered forms are known by their stem.
STEMS = (4, 5, 6)


def toxic_segments(scores: list[tuple[int, float]], drift: float) -> list[tuple[int, int, float]]:
    """All maximal-scoring segments as first word, last word and score.

    ``scores`` lists the words with a positive score by position; every other word
    costs ``drift``. Segments are kept with the running totals at their ends; a new one
    joins earlier ones as long as that raises the score, and each joins only once.
    """
    # First and last word, total before and after, and the nearest earlier segment with a lower total before it.
    segments: list[tuple[int, int, float, float, int]] = []
    total, at = 0.0, 0
    for place, score in scores:
        total -= drift * (place - at)
        first, before = place, total
        total += score
        at = place + 1
        while True:
            j = len(segments) - 1
            while j >= 0 and segments[j][2] >= before:
                j = segments[j][4]
            if j < 0 or segments[j][3] >= total:
                break
            first, before = segments[j][0], segments[j][2]
            del segments[j:]
        segments.append((first, place, before, total, j))
    return [(a, b, after - before) for a, b, before, after, _ in segments]


class _Scores(dict):
    """The score of every word met so far: the highest of the word and its stems, 0 when none is in the model."""

    def __init__(self, words: dict[str, float]):
        super().__init__()
        self.words = words

    def __missing__(self, word: str) -> float:
        forms = [word, *(word[:k] + "*" for k in STEMS if len(word) > k)]
        if len(self) > 1_000_000:
            self.clear()
        self[word] = score = max(self.words.get(f, 0.0) for f in forms)
        return score


@dataclass
class ToxicityModel:
    """Word scores, the cost of other words, the extreme-value parameters and the logistic curve."""

    words: dict[str, float]
    drift: float
    rate: float
    scale: float
    slope: float = 1.0
    offset: float = 0.0

    @cached_property
    def scores(self) -> _Scores:
        return _Scores(self.words)

    def passages(self, text: str | None) -> list[tuple[int, int, float]]:
        """Significant segments: first and last word, and the score beyond what chance gives in a text as long."""
        found = find_words((text or "").lower())
        scored = [(i, s) for i, s in enumerate(map(self.scores.__getitem__, found)) if s]
        chance = np.log(max(self.scale * len(found), 1.0))
        return [(a, b, e) for a, b, s in toxic_segments(scored, self.drift) if (e := self.rate * s - chance) > 0]

    def evidence(self, text: str | None) -> float:
        """The sum over significant segments, on a logarithmic scale."""
        return float(np.log1p(sum(e for _, _, e in self.passages(text))))

    def probability(self, evidence: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-(self.slope * evidence + self.offset)))


def _stems(words: str, length: int) -> Column:
    """The first ``length`` letters of all longer words, marked with a star."""
    longer = F.filter(words, lambda x: F.length(x) > length)
    return F.transform(longer, lambda x: F.concat(F.left(x, F.lit(length)), F.lit("*")))


def _logistic(x: np.ndarray, n: np.ndarray, toxic: np.ndarray) -> tuple[float, float]:
    """Slope and offset of the logistic curve through ``toxic`` of ``n`` at each ``x``, by Newton's method with a weak prior."""
    design, w = np.stack([x, np.ones_like(x)], axis=1), np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(design @ w, -30, 30)))
        gradient = design.T @ (toxic - n * p) - 1e-3 * w
        hessian = (design * (n * p * (1 - p))[:, None]).T @ design + 1e-3 * np.eye(2)
        w = w + np.clip(np.linalg.solve(hessian, gradient), -2, 2)
    return float(w[0]), float(w[1])


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, text: str = "text", doc_id: str = "doc_id",
    sample_rows: int = 50_000, min_texts: int = 3, min_z: float = 2.0, min_odds: float = 1.5, prior: float = 10.0,
) -> ToxicityModel:
    """Learn from ``labels`` (``doc_id``, ``toxic`` 0 or 1); rows with a null label are left out.

    At most ``sample_rows`` labels are used, chosen by a hash of the id. A word belongs to
    the model when its log-odds reach ``min_odds`` and are ``min_z`` standard deviations
    above zero. It needs ``min_texts`` toxic texts, however many there are in all, so that
    a language or topic with few of them has words of its own.
    Without toxic examples every document is rated by the base rate.
    """
    ship_modules(docs.sparkSession)
    chosen = (
        labels.where("toxic is not null and doc_id is not null").select("doc_id", F.col("toxic").cast("int").alias("toxic"))
        .orderBy(F.xxhash64("doc_id"), "doc_id", "toxic").limit(sample_rows)
    )
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")).join(F.broadcast(chosen), "doc_id")
    # A word counts once per text and a text once, however often either is repeated.
    texts = rows.groupBy(F.xxhash64("text").alias("h")).agg(F.min("doc_id").alias("doc_id"), F.max("toxic").alias("label")).drop("h")
    counts = (
        rows.join(F.broadcast(texts), "doc_id")
        .select("label", F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit("(?U)\\w+"), F.lit(0))).alias("w"))
        .select("label", F.explode(F.array_distinct(F.concat("w", *(_stems("w", k) for k in STEMS)))).alias("word"))
        .groupBy("word").agg(F.sum("label").alias("t"), F.count("*").alias("n"))
    )
    total_t, total_n = (float(v or 0) for v in texts.agg(F.sum("label"), F.count("*")).first())
    t, other = F.col("t"), F.col("n") - F.col("t")
    # The prior is half a text at least: a word that other text never has would else have no certain log-odds.
    a = F.greatest(prior * F.col("n") / max(total_n, 1), F.lit(0.5))
    odds = lambda k, total: F.log((k + a) / F.greatest(total + prior - k - a, F.lit(0.5)))
    telling = (
        counts.where(t >= min_texts)
        .select("word", (other + 0.5).alias("other"), (odds(t, total_t) - odds(other, total_n - total_t)).alias("delta"),
                F.sqrt(1 / (t + a) + 1 / (other + a)).alias("error"))
        .where((F.col("delta") >= min_odds) & (F.col("delta") >= min_z * F.col("error")))
        .select("word", "other", "delta").toPandas()
    )
    score = telling["delta"].to_numpy(float)
    words = dict(zip(telling["word"], score.tolist(), strict=True))
    # In other text the expected score must be negative; the rate then solves sum(share * exp(rate * score)) = 1.
    clean = counts.agg(F.sum(F.col("n") - F.col("t"))).first()[0] or 1
    share = telling["other"].to_numpy(float) / clean
    drift = 2 * float(share @ score) + 0.05
    low, high = 1e-6, 20.0
    for _ in range(60):
        rate = (low + high) / 2
        over = share @ np.exp(rate * score) + (1 - share.sum()) * np.exp(-rate * drift) > 1
        low, high = (low, rate) if over else (rate, high)
    model = ToxicityModel(words, drift, low, float(max(share.sum(), 1e-6)))
    curve = (
        with_evidence(rows, model).groupBy(F.round("evidence", 2).alias("x"))
        .agg(F.count("*").alias("n"), F.sum("toxic").alias("t")).toPandas()
    )
    if len(curve):
        model.slope, model.offset = _logistic(*(curve[c].to_numpy(float) for c in ("x", "n", "t")))
    return model


def with_evidence(docs: DataFrame, model: ToxicityModel, text: str = "text") -> DataFrame:
    """``docs`` with ``evidence``, what its toxic passages score beyond chance."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def rate(series: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for s in series:
            yield pd.Series([shared.value.evidence(t) for t in s], dtype=float)

    return docs.withColumn("evidence", rate(F.col(text)))


def score_toxicity(docs: DataFrame, model: ToxicityModel, text: str = "text") -> DataFrame:
    """``docs`` with ``score``, the probability from 0 to 1 that a document is toxic. Null and empty texts get the lowest."""
    logit = F.col("evidence") * model.slope + model.offset
    docs, names = set_aside(docs, "evidence")
    scored = with_evidence(docs, model, text).withColumn("score", 1 / (1 + F.exp(-logit)))
    return scored.drop("evidence").withColumnsRenamed(names)
