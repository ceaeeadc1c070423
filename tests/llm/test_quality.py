import random

import numpy as np
import pytest

from callgrid.llm import quality

DOCS, LABELS = "doc_id long, text string, score string", "doc_id long, quality int, toxic int"


def example(n):
    """Invented texts; one in six is shouted or decorated with signs."""
    rng = random.Random(4)
    docs = []
    for i in range(n):
        words = ["".join(rng.choices("abcdefghi", k=rng.randint(2, 9))) for _ in range(rng.randint(5, 200))]
        words = words if i % 6 else [w.upper() + "!!" if i % 12 else w + "$$$" for w in words]
        docs.append((i, " ".join(words) + ".", "x"))
    return docs, [(i, int(i % 6 > 0), 0) for i in range(n) if rng.random() < 0.7]


def test_pairs_rank_good_above_bad():
    rng = np.random.default_rng(1)
    good, bad = rng.normal(0, 1, (300, 4)) + [1, 0, -2, 0], rng.normal(0, 1, (200, 4))
    weights = quality.fit_pairs(good, bad)
    assert weights[0] > 0.5 and weights[2] < -1 and abs(weights[1]) < 0.3
    assert np.mean((good @ weights)[:, None] > (bad @ weights)) > 0.9


def test_cut_lies_in_the_gap():
    strengths, good = np.array([0, 1, 2, 10, 11, 12.0]), np.array([False] * 3 + [True] * 3)
    assert 2 < quality.best_cut(strengths, good, 0.5, np.array([0, 2, 10, 12.0])) <= 10


@pytest.mark.parametrize("text", [None, "", " \n ", "a", "\n\nline\nline\n", "x" * 300000, "Ü" * 9, "a b " * 50000])
def test_measures_are_bounded(text):
    assert len(quality.measures(text)) == len(quality.measures("plain words")) and all(0 <= m <= 1.5 for m in quality.measures(text))


def test_held_out_accuracy(spark, tmp_path):
    docs, labels = example(1500)
    odd = [(None, None, "x"), (None, "plain words", "x"), (3, "", "x"), (3, "", "x")]
    spark.createDataFrame(docs + odd, DOCS).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame(labels + [(None, 0, 0), (8, None, 0)], LABELS).write.parquet(f"{tmp_path}/labels.parquet")
    rows = quality.document_quality(spark, str(tmp_path)).collect()
    assert len(rows) == 1504 and all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.3) for r in rows)
    held = [r for r in rows if r.held_out and r.doc_id != 3]
    assert len(held) > 200 and np.mean([r.predicted == (r.doc_id % 6 > 0) for r in held]) > 0.98


@pytest.mark.parametrize("docs, labels", [([], []), ([(1, "word", "x")], []), ([], [(1, 1, 1)]), ([(2, "word", "x")], [(2, 1, 1)])])
def test_without_examples_every_text_is_good(spark, docs, labels):
    docs, labels = spark.createDataFrame(docs, DOCS), spark.createDataFrame(labels, LABELS)
    assert [r.score for r in quality.quality_scores(docs, docs, labels).collect()] == [1.0] * docs.count()
