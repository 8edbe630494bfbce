import math
import random

import numpy as np
import pytest

from gridtally.llm import whitening

SCHEMA = "vec_id long, embedding array<float>, x string, copies int"


def vectors(count, length=12, seed=3):
    rng = np.random.default_rng(seed)
    mixed = rng.normal(size=(count, length)) @ rng.normal(size=(length, length)) * 0.2
    return mixed.astype(np.float32).tolist()


def expected(rows, count_copies=True):
    """Every figure over all rows at once, in exact arithmetic where it is exact."""
    kept = [(i, [math.floor(1024 * float(np.float32(c))) + 100_000 for c in v]) for i, v, *_ in rows
            if v and all(c is not None and math.isfinite(c) for c in v)]
    fit = [x for _, x in kept] if count_copies else [list(x) for x in {tuple(x) for _, x in kept}]
    n, total = len(fit), [sum(c) for c in zip(*fit)]
    centred = np.array(fit, float) - np.array(total) / n
    variance, directions = np.linalg.eigh(centred.T @ centred / n)
    return n, {i: sum((n * c - s) ** 2 for c, s in zip(x, total)) for i, x in kept}, \
        variance[::-1], directions[:, ::-1], {i: np.array(x) - np.array(total) / n for i, x in kept}


@pytest.mark.parametrize("count_copies", [True, False])
def test_matches_all_rows_at_once(spark, count_copies):
    data = vectors(150)
    data += [data[0]] * 90 + [None, [1.0, None] + data[0][2:], [math.nan] + data[0][1:], [math.inf] + data[0][1:]]
    random.Random(1).shuffle(data)
    rows = [(i, v, "clash", 1) for i, v in enumerate(data)]
    found = whitening.whiten(spark.createDataFrame(rows, SCHEMA).repartition(5), count_copies=count_copies).collect()
    n, deviation, variance, directions, centred = expected(rows, count_copies)
    assert sorted((r.vec_id, r.component) for r in found) == [(i, c) for i in sorted(centred) for c in range(1, 9)]
    signs = {}
    for r in found:
        k = r.component - 1
        value = centred[r.vec_id] @ directions[:, k] / math.sqrt(variance[k])
        if abs(value) > 1e-3:
            signs.setdefault(k, np.sign(value * r.whitened))
        assert (r.n, r.deviation) == (n, deviation[r.vec_id])
        assert abs(r.whitened) == pytest.approx(abs(value), abs=1e-8)
        assert abs(value) <= 1e-3 or np.sign(value * r.whitened) == signs[k]
        assert r.explained == pytest.approx(variance[k] / variance.sum(), rel=1e-9)
        assert r.identity_error < 1e-9


def test_odd_rows(spark):
    rows = [(None, [0.5, 0.25], "", 0), (None, [0.5, 0.25], "", 0), (3, [0.25, 0.25], "", 0), (3, [0.25, 0.25], "", 0),
            (4, [1.0], "", 0), (5, [], "", 0), (6, [1e30, 0.0], "", 0)]
    found = whitening.whiten(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted((r.vec_id or 0, r.component) for r in found) == [(0, 1), (0, 1), (0, 2), (0, 2), (3, 1), (3, 1), (3, 2), (3, 2)]
    assert {abs(r.whitened) for r in found if r.component == 1} == {1.0}
    assert all(r.whitened is None and r.explained == 0 for r in found if r.component == 2)


def test_equal_vectors_have_no_variance(spark):
    found = whitening.whiten(spark.createDataFrame([(1, [1.0, 2.0], "", 0)] * 3, SCHEMA)).collect()
    assert [(r.deviation, r.whitened, r.explained, r.identity_error) for r in found] == [(0, None, None, None)] * 6


def test_empty_table(spark):
    assert whitening.whiten(spark.createDataFrame([], SCHEMA)).collect() == []


def test_a_hot_vector_is_spread_over_tasks(spark):
    data = vectors(40) + [[0.5] * 12] * 4000
    rows = spark.createDataFrame([(i, v, "", 0) for i, v in enumerate(data)], SCHEMA)
    assert whitening.whiten(rows).groupBy("vec_id").count().where("count = 8").count() == len(data)
