import random

import numpy as np
import pytest

from callgrid.llm import toxicity

DOCS = "doc_id long, text string, toxic string"
LABELS = "doc_id long, toxic int, quality int"


def example(n, seed):
    """Invented texts; one in eight holds made-up insults from a short list."""
    rng = random.Random(seed)
    words = ["".join(rng.choices("abcdefg", k=4)) for _ in range(300)]
    insults = ["zorgling", "quuxface", "blargoid", "snorfle"]
    docs, labels = [], []
    for i in range(n):
        own, toxic = rng.choices(words, k=rng.randint(5, 80)), i % 8 == 0
        own[::7] = rng.choices(insults, k=len(own[::7])) if toxic else own[::7]
        docs.append((i, " ".join(own).title(), "x"))
        labels += [(i, int(toxic), 1)] if rng.random() < 0.6 else []
    return docs, labels


def test_risk_estimator_finds_hidden_positives():
    rng = np.random.default_rng(0)
    draw = lambda n, toxic: np.hstack([rng.random((n, 5)) < (0.7 if toxic else 0.01), rng.random((n, 20)) < 0.3])
    weights, bias = toxicity.fit_positive_unlabelled(draw(200, True), np.vstack([draw(900, False), draw(100, True)]), 0.1)
    assert (draw(500, True) @ weights + bias > 0).mean() > 0.9
    assert (draw(500, False) @ weights + bias < 0).mean() > 0.95


def test_held_out_accuracy(spark, tmp_path):
    docs, labels = example(1200, 5)
    spark.createDataFrame(docs + [(None, None, "x"), (7, "", "x"), (7, "", "x")], DOCS).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame(labels + [(None, 1, 0), (5, None, 0)], LABELS).write.parquet(f"{tmp_path}/labels.parquet")
    rows = toxicity.toxic_documents(spark, str(tmp_path)).collect()
    assert len(rows) == 1203 and all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.3) for r in rows)
    held = [r for r in rows if r.held_out]
    assert 200 < len(held) < 400 and np.mean([r.predicted == (r.doc_id % 8 == 0) for r in held]) > 0.97


def test_filter_keeps_clean_rows_whole(spark):
    docs, labels = example(800, 6)
    kept = toxicity.drop_toxic(spark.createDataFrame(docs, DOCS), spark.createDataFrame(labels, LABELS))
    ids = {r.doc_id for r in kept.collect()}
    assert kept.columns == ["doc_id", "text", "toxic"]
    assert len(ids - {i for i in range(800) if i % 8}) < 5 and len(ids) > 680


@pytest.mark.parametrize("docs, labels", [([], []), ([(1, "word", "x")], []), ([], [(1, 1, 1)]), ([(2, "word", "x")], [(1, 1, 1)])])
def test_without_examples_everything_is_clean(spark, docs, labels):
    kept = toxicity.drop_toxic(spark.createDataFrame(docs, DOCS), spark.createDataFrame(labels, LABELS))
    assert kept.count() == len(docs)
