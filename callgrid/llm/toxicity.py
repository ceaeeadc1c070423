"""Toxicity scores learned from confirmed toxic examples and unlabelled text.

Non-negative positive-unlabelled learning: the unlabelled documents hold an
unknown few toxic ones, so the risk of calling them clean is corrected by the
share of toxic documents (the class prior), and that corrected part is kept
from falling below zero, where a flexible model would only be overfitting.

The model is linear over the presence of words and of word beginnings, which
stand for a word's other forms.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callgrid.llm.common import checkpointed, in_fold, read_table

STEM_LETTERS = 4
POSITIVE_DOCS = 3_000
UNLABELLED_DOCS = 20_000
FEATURES = 400
LEAST_EXCESS = 4.0
TOXIC_SCORE = 0.3

_LETTERS = re.compile(r"[^\W\d_]+")


def text_features(text: str | None) -> set[str]:
    """The distinct lower-case words of a text, and with a mark the beginnings of the longer ones."""
    words = set(_LETTERS.findall((text or "").lower()))
    return words | {w[:STEM_LETTERS] + "-" for w in words if len(w) > STEM_LETTERS}


@dataclass(frozen=True)
class ToxicityModel:
    weights: dict[str, float]
    bias: float

    def score(self, text: str | None) -> float:
        found = self.weights.keys() & text_features(text)
        return float(1 / (1 + np.exp(-self.bias - sum(self.weights[f] for f in sorted(found)))))


def fit_positive_unlabelled(positive: np.ndarray, unlabelled: np.ndarray, prior: float, steps: int = 800,
                            rate: float = 0.05, penalty: float = 1e-5) -> tuple[np.ndarray, float]:
    """Weights and bias of a linear model that minimize the non-negative risk under the sigmoid loss.

    The risk is prior * E[loss(toxic)] + max(0, E[clean loss(unlabelled)] - prior * E[clean loss(toxic)]).
    A step whose corrected part is below zero raises that part instead.
    """
    x = np.vstack([positive, unlabelled]).astype(np.float32)
    x = np.hstack([x, np.ones((len(x), 1), np.float32)])
    n, w = len(positive), np.zeros(x.shape[1], np.float32)
    share = np.concatenate([np.full(n, -prior / n), np.full(len(x) - n, 1 / (len(x) - n))])
    first, second = np.zeros_like(w), np.zeros_like(w)
    for step in range(1, steps + 1):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = share * p * (1 - p)
        if share @ p < 0:
            slope = -slope
        else:
            slope[:n] *= 2  # the toxic examples' own loss has the same slope as their correction
        gradient = x.T @ slope.astype(np.float32) + penalty * np.append(w[:-1], 0)
        first, second = 0.9 * first + 0.1 * gradient, 0.999 * second + 0.001 * gradient**2
        w -= rate * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.999**step)) + 1e-8)
    return w[:-1], float(w[-1])


def train_toxicity(docs: DataFrame, labels: DataFrame, positive_docs: int = POSITIVE_DOCS,
                   unlabelled_docs: int = UNLABELLED_DOCS, features: int = FEATURES) -> ToxicityModel:
    """Fit on samples of about ``positive_docs`` toxic and ``unlabelled_docs`` other documents.

    ``docs`` needs doc_id and text, ``labels`` doc_id and toxic.  The class prior is the
    share of toxic ones among the labels.  Without a toxic example every score is 0.
    """
    toxic = labels.where("toxic = 1 and doc_id is not null").select("doc_id").distinct()
    n_toxic, n_labels, n_docs = toxic.count(), labels.where("toxic is not null").count(), docs.count()
    if not n_toxic or not n_docs:
        return ToxicityModel({}, -np.inf)
    some = toxic.sample(min(1.0, positive_docs / n_toxic), seed=1)  # bounded, so fit to be broadcast
    split = F.pandas_udf(lambda texts: pd.Series([list(text_features(t)) for t in texts]), "array<string>")
    positive = docs.join(F.broadcast(some), "doc_id").select(F.lit(1).alias("toxic"), split("text").alias("features"))
    others = docs.sample(min(1.0, unlabelled_docs / n_docs), seed=2)
    sample = checkpointed(positive.union(others.select(F.lit(0), split("text"))))
    sizes = {r.toxic: r.n for r in sample.groupBy("toxic").agg(F.count("*").alias("n")).collect()}
    if len(sizes) < 2:
        return ToxicityModel({}, -np.inf)
    each = sample.select("toxic", F.explode("features").alias("feature")).groupBy("feature")
    # By how many standard errors toxic documents have a feature more often than others.
    excess = ((F.sum("toxic") / sizes[1] - F.sum(1 - F.col("toxic")) / sizes[0])
              / F.sqrt(F.count("*") / sum(sizes.values()) * (1 / sizes[1] + 1 / sizes[0])))
    chosen = [r.feature for r in each.agg(excess.alias("excess")).where(F.col("excess") > LEAST_EXCESS)
              .orderBy(F.desc("excess"), "feature").limit(features).collect()]
    held = {f: i for i, f in enumerate(chosen)}
    find = F.pandas_udf(lambda lists: pd.Series([[held[f] for f in x if f in held] for x in lists]), "array<int>")
    rows = sample.select("toxic", find("features").alias("places")).collect()
    x = np.zeros((len(rows), len(chosen)), np.float32)
    for row, r in zip(x, rows):
        row[r.places] = 1
    toxic_row = np.array([r.toxic == 1 for r in rows])
    weights, bias = fit_positive_unlabelled(x[toxic_row], x[~toxic_row], n_toxic / max(n_labels, n_toxic))
    return ToxicityModel(dict(zip(chosen, map(float, weights))), bias)


def toxicity_score(docs: DataFrame, model: ToxicityModel, text_col: str = "text"):
    """A column with each text's score from 0 (clean) to 1; null and empty texts score as texts without words."""
    held = docs.sparkSession.sparkContext.broadcast(model)
    score = F.pandas_udf(lambda texts: pd.Series([held.value.score(t) for t in texts], dtype="float64"), "double")
    return score(text_col)


def drop_toxic(docs: DataFrame, labels: DataFrame, toxic_score: float = TOXIC_SCORE) -> DataFrame:
    """The rows of ``docs`` that score below ``toxic_score`` under a model trained on them."""
    model = train_toxicity(docs, labels)
    return docs.where(toxicity_score(docs, model) < toxic_score)


def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's toxicity; a quarter of the ids is held out of training to measure the model."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    held_out = in_fold(F.col("doc_id"), 4, 2)
    model = train_toxicity(docs.where(~held_out), read_table(spark, data_dir, "labels").where(~held_out))
    return (docs.select("doc_id", held_out.alias("held_out"), toxicity_score(docs, model).alias("score"))
            .withColumn("predicted", (F.col("score") >= TOXIC_SCORE).cast("int")))
