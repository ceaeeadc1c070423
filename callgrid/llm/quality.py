"""Text quality learned by pairwise ranking.

A Bradley-Terry model gives each text a strength, linear in measures of its
surface; the chance that one text is preferred to another is the logistic
function of the difference of their strengths.  It is fitted to pairs of a
good and a bad example.  Texts below a quantile of the whole corpus's
strengths are rejected; the quantile is the one that parts the examples best.
"""

from __future__ import annotations

import math
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callgrid.llm.common import checkpointed, in_fold, read_table

EXAMPLES_PER_LABEL = 3_000
PAIRS = 30_000
QUANTILES = 1_000
GOOD_SCORE = 0.3

_UPPER = bytes(range(65, 91))
_LOWER = bytes(range(97, 123))
_DIGITS = bytes(range(48, 58))
_SPACE = b" \t\n\r\x0b\f"
_SENTENCE = b".,;:'\"-()?"
_SYMBOLS = bytes(b for b in range(33, 127) if b not in _UPPER + _LOWER + _DIGITS + _SENTENCE)


def measures(text: str | None) -> list[float]:
    """Shares of kinds of characters and of repetition in a text, each from 0 to about 1."""
    raw = (text or "").encode("utf-8", "surrogatepass")
    words, lines = raw.split(), [line for line in raw.split(b"\n") if line.strip()]
    if not words:
        return [0.0] * 9 + [1.0]
    share = lambda kind: 1 - len(raw.translate(None, kind)) / len(raw)
    counts = Counter(words)
    repeated = sum(a == b for a, b in zip(words, words[1:]))
    common = max(counts.values()) / len(words)
    return [share(_UPPER), share(_DIGITS), share(_SENTENCE), share(_SYMBOLS), repeated / len(words),
            common if len(words) > 20 else 0.0, 1 - len(set(lines)) / len(lines),
            min(1.0, sum(map(len, words)) / len(words) / 20), math.log1p(len(words)) / 10, 0.0]


@dataclass(frozen=True)
class QualityModel:
    weights: np.ndarray

    def strength(self, text: str | None) -> float:
        return float(np.dot(self.weights, measures(text)))


def fit_pairs(good: np.ndarray, bad: np.ndarray, pairs: int = PAIRS, steps: int = 30, penalty: float = 1e-3) -> np.ndarray:
    """Bradley-Terry weights by Newton steps on the logistic loss of ``pairs`` random differences."""
    rng = np.random.default_rng(0)
    x = good[rng.integers(len(good), size=pairs)] - bad[rng.integers(len(bad), size=pairs)]
    w = np.zeros(x.shape[1])
    for _ in range(steps):
        p = 1 / (1 + np.exp(np.clip(x @ w, -30, 30)))  # chance that the bad text is preferred
        slope = -(x * p[:, None]).mean(axis=0) + penalty * w
        curve = (x * (p * (1 - p))[:, None]).T @ x / pairs + penalty * np.eye(len(w))
        w -= np.linalg.solve(curve, slope)
    return w


def _examples(docs: DataFrame, labels: DataFrame, per_label: int) -> tuple[np.ndarray, np.ndarray, float]:
    """Measures and labels of random samples of about ``per_label`` good and bad documents; the share of good labels."""
    labels = labels.where("quality is not null and doc_id is not null").select("doc_id", "quality").distinct()
    sizes = {r.quality: r.n for r in labels.groupBy("quality").agg(F.count("*").alias("n")).collect()}
    chosen = labels.sampleBy("quality", {q: min(1.0, per_label / n) for q, n in sizes.items()}, seed=1) if sizes else labels
    measure = F.pandas_udf(lambda texts: pd.Series(map(measures, texts)), "array<double>")
    rows = docs.join(F.broadcast(chosen), "doc_id").select("quality", measure("text").alias("x")).collect()
    return (np.array([r.x for r in rows]), np.array([r.quality for r in rows], int),
            sizes.get(1, 0) / max(1, sum(sizes.values())))


def best_cut(strengths: np.ndarray, good: np.ndarray, good_share: float, quantiles: np.ndarray) -> float:
    """The cut between two neighbouring ``quantiles`` that gets the largest share of documents right.

    ``strengths`` and ``good`` are examples of both labels; ``good_share`` says how common the good ones are.
    """
    cuts = (quantiles[:-1] + quantiles[1:]) / 2 if len(quantiles) > 1 else quantiles
    right = np.array([np.mean(strengths[good] >= c) * good_share + np.mean(strengths[~good] < c) * (1 - good_share)
                      for c in cuts])
    best = np.flatnonzero(right >= right.max() - 1e-9)
    return float(cuts[best[len(best) // 2]])


def quality_scores(docs: DataFrame, training_docs: DataFrame, labels: DataFrame,
                   examples_per_label: int = EXAMPLES_PER_LABEL) -> DataFrame:
    """Rows (doc_id, score) for ``docs``: above ``GOOD_SCORE`` where the strength passes the corpus quantile.

    Learns from ``labels`` (doc_id, quality of 0 or 1) and the texts of
    ``training_docs``.  Null and empty texts are scored as the worst that the model
    knows of them.  Without examples of both labels every score is 1.
    """
    x, quality, good_share = _examples(training_docs, labels, examples_per_label)
    good = quality == 1
    if good.all() or not good.any():
        return docs.select("doc_id", F.lit(1.0).alias("score"))
    model = QualityModel(fit_pairs(x[good], x[~good]))
    held = docs.sparkSession.sparkContext.broadcast(model)
    strength = F.pandas_udf(lambda texts: pd.Series([held.value.strength(t) for t in texts], dtype="float64"), "double")
    ranked = checkpointed(docs.select("doc_id", strength("text").alias("strength")))
    cuts = [i / QUANTILES for i in range(1, QUANTILES)]
    quantiles = ranked.agg(F.percentile_approx("strength", cuts, 10 * QUANTILES)).first()[0]
    least = best_cut(x @ model.weights, good, good_share, np.unique(quantiles)) if quantiles else 0.0
    shift = math.log(GOOD_SCORE / (1 - GOOD_SCORE))
    return ranked.select("doc_id", (1 / (1 + F.exp(F.lit(least - shift) - F.col("strength")))).alias("score"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's quality; a fifth of the ids is held out of training to measure the model."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    held_out = in_fold(F.col("doc_id"), 5, 0)
    scores = quality_scores(docs, docs.where(~held_out), read_table(spark, data_dir, "labels").where(~held_out))
    return scores.select("doc_id", held_out.alias("held_out"), "score",
                         (F.col("score") >= GOOD_SCORE).cast("int").alias("predicted"))
