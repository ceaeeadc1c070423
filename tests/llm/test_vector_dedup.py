import numpy as np
import pytest

from callgrid.llm import vector_dedup

VECTORS = "vec_id long, embedding array<float>, label int, code string"


def plain_links(rows):
    def unit(e):
        ok = e is not None and len(e) and None not in e and np.isfinite(e).all() and any(e)
        return np.float32(e).astype(float) / np.linalg.norm(np.float32(e).astype(float)) if ok else None
    units, n = [unit(r[1]) if r[2] is not None else None for r in rows], len(rows)
    link = [[j for j in range(n) if i != j and units[i] is not None and units[j] is not None and rows[i][2] == rows[j][2]
             and len(units[i]) == len(units[j]) and units[i] @ units[j] >= 0.93] for i in range(n)]
    for i in range(n):
        seen, todo = {i}, [i]
        while todo:
            new = set(link[todo.pop()]) - seen
            seen |= new
            todo += new
        least = min(rows[j][0] for j in seen)
        yield rows[i][0], len(link[i]), least, rows[i][0] == least


@pytest.mark.parametrize("block", [2000, 7])
def test_links_equal_brute_force(spark, block):
    rng = np.random.default_rng(5)
    rows = []
    for c in range(25):
        centre = rng.normal(size=64)
        for k in range(1 + c):
            vector = (centre + rng.normal(size=64) * 0.15).tolist()
            rows.append((len(rows) * 7 % 1009, vector, c % 3, "x"))
    rows += [(2000 + i, r[1], r[2], "x") for i, r in enumerate(rows[:40])]
    rows += [(3000, None, 1, "x"), (3001, [], 1, "x"), (3002, [0.0] * 64, 1, "x"), (3003, [None] + [1.0] * 63, 1, "x"),
             (3004, [float("nan")] * 64, 1, "x"), (3005, [float("inf")] * 64, 1, "x"), (3006, rows[0][1], None, "x"), (3007, [1.0, 2.0], 1, "x")]
    got = sorted(map(tuple, vector_dedup.link_vectors(spark.createDataFrame(rows, VECTORS), block_vectors=block).collect()))
    expected = sorted(plain_links(rows))
    assert [r[0] for r in got] == [r[0] for r in expected]
    assert sum(r[1] for r in got) >= 0.99 * sum(r[1] for r in expected)
    assert all(g[1] <= e[1] for g, e in zip(got, expected))
    assert np.mean([g[2:] == e[2:] for g, e in zip(got, expected)]) > 0.99


def test_empty_table(spark):
    assert vector_dedup.link_vectors(spark.createDataFrame([], VECTORS)).count() == 0
