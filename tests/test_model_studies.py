"""Comparisons of saved models and the importance of their features."""

from __future__ import annotations

from itertools import product

import numpy as np
import pytest

from kernelframe.config import new_work_dir
from kernelframe.plans.model_studies import (
    compare_models, feature_importance, feature_importance_job, model_comparison_job)
from kernelframe.sources.tables import SCHEMAS

EXAMPLES = "dataset_id long, example_id long, split string, label double, features array<double>"


def make_inputs(spark, n=300):
    """Rows on a coarse grid, so that many vectors repeat, and models of every term."""
    rng = np.random.default_rng(8)
    X = np.column_stack([rng.integers(-2, 3, (n, 2)), np.full(n, 3)]).astype(float)
    y = np.where(X[:, 0] + rng.normal(0, 1, n) > 0, 1.0, -1.0)
    rows = [(1, i, "test", float(y[i]), X[i].tolist()) for i in range(n)]
    rows += [(2, i, "test", 1.0, [float(i)]) for i in range(4)]
    model = lambda i, d, kind, gamma, linear: (i, d, kind, gamma, None, None, linear, "signed", None)
    models = [model(1, 1, "linear_svm", None, [1.0, 0.0, 2.0]), model(2, 1, "linear_svm", None, [0.5, 0.4, 0.0]),
              model(3, 1, "irwls", 0.3, None), model(4, 1, "linear_svm", None, [2.0, 0.0, 0.0]),
              model(5, 2, "linear_svm", None, [1.0]), model(6, 2, "linear_svm", None, [2.0]),
              model(7, 3, "linear_svm", None, [1.0]), model(8, 3, "linear_svm", None, [2.0])]
    centers = [(3, 0, [2.0, 0.0, 3.0], 1.0), (3, 1, [-2.0, 1.0, 3.0], -0.7)]
    frames = [spark.createDataFrame(rows, EXAMPLES), spark.createDataFrame(models, SCHEMAS["models"]),
              spark.createDataFrame(centers, SCHEMAS["model_centers"])]
    rbf = lambda Z, c: np.exp(-0.3 * ((Z - c) ** 2).sum(axis=1))
    scores = {1: lambda Z: Z @ [1, 0, 2], 2: lambda Z: np.round(Z @ [0.5, 0.4, 0], 9), 4: lambda Z: Z @ [2, 0, 0],
              3: lambda Z: np.round(rbf(Z, [2, 0, 3]) - 0.7 * rbf(Z, [-2, 1, 3]), 12)}
    return frames, X, y, scores


def beats(f, y):
    """Matrix of positives against negatives: 1 if the positive scores higher, 0.5 if equal."""
    diff = f[y > 0][:, None] - f[y < 0][None, :]
    return (diff > 0) + 0.5 * (diff == 0)


def test_comparison_matches_brute_force(spark):
    (test, models, centers), X, y, scores = make_inputs(spark)
    got = {(r["model_a"], r["model_b"]): r for r in
           compare_models(test, models, centers, new_work_dir(spark, "test")).collect()}
    assert set(got) == {(1, 2), (1, 3), (1, 4), (2, 3), (2, 4), (3, 4), (5, 6), (7, 8)}
    for a, b in [(1, 2), (1, 3), (2, 3), (2, 4)]:
        A, B = beats(scores[a](X), y), beats(scores[b](X), y)
        error = np.sqrt(sum(np.var((A - B).mean(axis=k), ddof=1) / A.shape[1 - k] for k in (0, 1)))
        want = (A.shape[0], A.shape[1], A.mean(), B.mean(), error, (A.mean() - B.mean()) / error)
        assert tuple(got[a, b])[3:] == pytest.approx(want, rel=1e-6)
    same = got[1, 4]
    assert same["auc_a"] == pytest.approx(same["auc_b"]) and same["std_error"] < 1e-12 and same["z"] is None
    assert tuple(got[5, 6])[3:] == (4, 0, None, None, None, None)
    assert tuple(got[7, 8])[3:] == (0, 0, None, None, None, None)


@pytest.mark.parametrize("block_rows", [10_000, 500])
def test_importance_is_near_the_mean_of_all_shuffles(spark, block_rows):
    (test, models, centers), X, y, scores = make_inputs(spark, 2000)
    found = feature_importance(test, models, centers, new_work_dir(spark, "test"), block_rows=block_rows).collect()
    got = {(r["model_id"], r["feature"]): r for r in found}
    assert set(got) == set(product((1, 2, 3, 4), (1, 2, 3))) | {(5, 1), (6, 1)}
    rng = np.random.default_rng(1)
    for (model, feature), r in got.items():
        if model > 4:
            assert r["auc"] is r["auc_shuffled"] is r["importance"] is None
            continue
        auc, mean = beats(scores[model](X), y).mean(), []
        for _ in range(10):
            Z = X.copy()
            Z[:, feature - 1] = rng.permutation(Z[:, feature - 1])
            mean.append(beats(scores[model](Z), y).mean())
        assert r["auc"] == pytest.approx(auc) and r["auc_shuffled"] == pytest.approx(np.mean(mean), abs=0.02)
        if feature == 3 or (feature == 2 and model in (1, 4)):
            assert abs(r["importance"]) < 1e-12
    assert got[1, 1]["importance"] > 0.2


def test_jobs_agree_on_auc(spark, sf0001):
    pairs = model_comparison_job(spark, sf0001).toPandas()
    features = feature_importance_job(spark, sf0001).toPandas()
    assert len(pairs) and not features.duplicated(["model_id", "feature"]).any()
    auc = features.groupby("model_id").auc.first()
    for r in pairs.dropna(subset=["auc_a"]).itertuples():
        assert auc[r.model_a] == pytest.approx(r.auc_a) and auc[r.model_b] == pytest.approx(r.auc_b)
