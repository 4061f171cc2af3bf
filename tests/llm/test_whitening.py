"""Whitening against exact fractions and NumPy, with odd vectors."""

import math
from fractions import Fraction

import numpy as np
import pytest

from touchline.llm import queries, whitening

SCHEMA = "vec_id long, embedding array<float>, x string"


def reference(rows):
    """Whole-number vectors of the usable rows and the exact covariance of the distinct ones."""
    usable = {i: tuple(math.floor(64 * float(np.float32(c))) + 1_000_000 for c in v) for i, v, _ in rows
              if v and all(c is not None and math.isfinite(c) for c in v)}
    fit = sorted(set(usable.values()))
    sums = [sum(column) for column in zip(*fit)]
    centred = [[Fraction(v) - Fraction(s, len(fit)) for v, s in zip(x, sums)] for x in fit]
    covariance = [[sum(r[a] * r[b] for r in centred) / len(fit) for b in range(len(sums))] for a in range(len(sums))]
    return usable, fit, sums, np.array(covariance, float)


@pytest.mark.parametrize("size, scale", [(6, 1.0), (20, 0.3), (6, 1e9)])
def test_components_match_exact_fractions(spark, tmp_path, size, scale):
    rng = np.random.default_rng(size)
    rows = [(i, [float(c) for c in rng.normal(size=size) * np.linspace(1, 3, size) * scale], "extra") for i in range(60)]
    rows += [(100 + i, rows[0][1], None) for i in range(30)]  # one vector many times
    rows += [(200, None, ""), (201, [], ""), (202, [None] * size, ""), (203, [math.nan] * size, ""), (204, [math.inf] + [0.0] * (size - 1), "")]
    spark.createDataFrame(rows, SCHEMA).repartition(4).write.parquet(str(tmp_path / "embeddings.parquet"))
    usable, fit, sums, covariance = reference(rows)
    got = queries.whitened_embeddings(spark, str(tmp_path)).collect()
    values, vectors = np.linalg.eigh(covariance)
    k, n = min(16, size), len(fit)
    assert len(got) == len(usable) * k and {r.n for r in got} == {n} and {r.vec_id for r in got} == set(usable)
    assert all(r.identity_error < 1e-9 for r in got)
    signs = {}
    for r in sorted(got, key=lambda r: r.vec_id):
        x, e, v = usable[r.vec_id], values[-r.component], vectors[:, -r.component]
        exact = sum((n * c - s) ** 2 for c, s in zip(x, sums))
        assert r.deviation == (exact if exact < 2 ** 63 else None)
        assert math.isclose(r.explained, e / np.trace(covariance), rel_tol=1e-9)
        expected = float(np.array([float(Fraction(c) - Fraction(s, n)) for c, s in zip(x, sums)]) @ v) / math.sqrt(e)
        sign = signs.setdefault(r.component, 1 if r.whitened * expected > 0 else -1)
        assert math.isclose(r.whitened, sign * expected, rel_tol=1e-6, abs_tol=1e-8)


def test_tables_without_variance_or_vectors(spark, tmp_path):
    same = spark.createDataFrame([(i, [0.5, 0.5, 0.5], "") for i in range(3)] + [(9, [1.0], "")], SCHEMA)
    fitted = whitening.fit(same)
    assert fitted.moments.n == 1 and fitted.identity_error == 0 and fitted.explained == [0.0] * 3
    assert {(r.deviation, *r.whitened) for r in whitening.whiten(same, fitted).collect()} == {(0, 0.0, 0.0, 0.0)}
    spark.createDataFrame([(1, None, "")], SCHEMA).write.parquet(str(tmp_path / "embeddings.parquet"))
    assert queries.whitened_embeddings(spark, str(tmp_path)).collect() == []
