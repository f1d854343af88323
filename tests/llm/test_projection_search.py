import random

import numpy as np
import pytest

from tarmac.llm import projection_search


def brute_force(rows: list, k: int) -> dict:
    """{query: [(vec_id, score)]} over usable rows, for ids that are multiples of 50."""
    good = [(i, np.array(v, float)) for i, v in rows if i is not None and v is not None and None not in v and np.isfinite(np.array(v, float)).all() and any(v)]
    score = lambda a, b: float(a @ b / np.linalg.norm(a) / np.linalg.norm(b))
    return {q: sorted(((i, score(a, b)) for i, b in good if i != q), key=lambda x: (-round(x[1], 12), x[0]))[:k] for q, a in good if q % 50 == 0}


def found(spark, rows: list, **options) -> dict:
    df = spark.createDataFrame([(i, v, "x", 1.0) for i, v in rows], "vec_id long, embedding array<float>, cell string, score double").repartition(3)
    out = {}
    for r in sorted(projection_search.nearest(df, "vec_id % 50 = 0", **options).collect(), key=lambda r: (r.query_id, r["rank"])):
        out.setdefault(r.query_id, []).append((r.vec_id, r.score))
        assert r["rank"] == len(out[r.query_id])
    return out


def as_float(v):
    return [float(np.float32(x)) for x in v]


@pytest.mark.parametrize("spread", [0.2, 3.0])
def test_recall_against_brute_force(spark, spread):
    rng = np.random.default_rng(4)
    centres = rng.standard_normal((12, 32))
    rows = [(i, as_float(centres[i % 12] + spread * rng.standard_normal(32))) for i in range(3000)]
    got, want = found(spark, rows), brute_force(rows, 5)
    assert got.keys() == want.keys() and all(len(g) == 5 for g in got.values())
    hits = sum(len({i for i, _ in got[q]} & {i for i, _ in want[q]}) for q in want)
    assert hits >= 0.95 * 5 * len(want)
    scores = {(q, i): s for q, near in brute_force(rows, len(rows)).items() for i, s in near}
    assert all(abs(scores[q, i] - s) < 1e-12 for q, near in got.items() for i, s in near)


def test_copies_nulls_and_ties(spark):
    rng = random.Random(3)
    same = as_float([1, 2, 3, 4])
    rows = [(i, same) for i in range(0, 900, 3)] + [(i, [2 * x for x in same]) for i in range(1, 30, 3)]
    rows += [(i, as_float([rng.gauss(0, 1) for _ in range(4)])) for i in range(2, 900, 3)]
    rows += [(1000, None), (1050, []), (1100, [0.0] * 4), (1150, [1.0, None, 0.0, 0.0]), (1200, [float("nan"), 1.0, 0.0, 0.0]), (1250, [float("inf"), 1.0, 0.0, 0.0]), (None, same)]
    got, want = found(spark, rows), brute_force(rows, 5)
    assert got.keys() == want.keys()
    for q in want:
        if q % 3 == 0:
            assert [i for i, _ in got[q]] == [i for i, _ in want[q]]


def test_few_rows_repeated_rows_and_none(spark):
    rows = [(0, [1.0, 0.0]), (0, [1.0, 0.0]), (1, [1.0, 1.0]), (2, [0.0, 1.0]), (3, [1.0])]
    got = found(spark, rows)
    assert [i for i, _ in got[0]] == [3, 1, 2]
    assert found(spark, [(0, [1.0])]) == {}
    assert found(spark, [(0, None)]) == {}


def test_chi_square_quantile():
    assert projection_search.chi_square_quantile(0.95, 8) == pytest.approx(15.507, abs=1e-3)
    assert projection_search.chi_square_quantile(0.5, 2) == pytest.approx(1.3863, abs=1e-4)
