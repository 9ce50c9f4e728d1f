"""Calibration, and fits that share their passes over the rows."""

from __future__ import annotations

import numpy as np
import pytest

from kernelframe.functions import arrow_passes as ap
from kernelframe.operators import calibration
from kernelframe.plans import evaluation_jobs, multiclass


def _closest_rising(labels: list[list[float]]) -> list[float]:
    """Isotonic means by their definition: the largest over starts of the smallest mean over ends."""
    mean = lambda a, b: np.mean(np.concatenate(labels[a:b + 1]))
    return [max(min(mean(a, b) for b in range(i, len(labels))) for a in range(i + 1)) for i in range(len(labels))]


def test_calibration_curve_is_the_closest_rising_one(spark):
    rng = np.random.default_rng(4)
    rows = [(m, float(s), "val", bool(rng.random() < 0.2 + s / 50)) for m in (1, 2) for s in rng.integers(0, 30, 150)]
    rows += [(m, s, "test", True) for m in (1, 2, 3) for s in (-5.0, 2.5, 11.0, 99.0)] + [(3, 1.0, "val", True)]
    clean = spark.createDataFrame(rows, "model_id long, score double, split string, positive boolean")
    bucketed = calibration.bucket_scores(calibration.score_counts(clean)).cache()
    got = {(r["model_id"], r["score"]): r["probability"] for r in calibration.score_probabilities(
        bucketed, calibration.calibration_curve(bucketed)).collect()}
    for m in (1, 2):
        scores = sorted({s for n, s, split, _ in rows if n == m and split == "val"})
        want = _closest_rising([[float(p) for n, s, split, p in rows if (n, s, split) == (m, at, "val")] for at in scores])
        assert [got[m, s] for s in scores] == pytest.approx(want)
        assert got[m, -5.0] == pytest.approx(want[0]) and got[m, 99.0] == pytest.approx(want[-1])
        assert got[m, 2.5] == pytest.approx(want[max(i for i, s in enumerate(scores) if s <= 2.5)])
    assert got[3, 11.0] is None


def test_every_clean_test_row_is_calibrated_once(spark, sf0001):
    got = evaluation_jobs.score_calibration_job(spark, sf0001).toPandas()
    report = evaluation_jobs.evaluation_report_job(spark, sf0001).where("split = 'test'").toPandas()
    assert got["score_id"].is_unique and len(got) == report["n_rows"].sum()
    assert got["probability"].dropna().between(0, 1).all() and got["probability"].notna().any()


def test_passes_split_at_the_size_limits(spark):
    params = {g: {"centers": np.zeros(10)} for g in range(5)}
    assert list(ap.waves(params, dict.fromkeys(params, 4), max_values=8)) == [[0, 1], [2, 3], [4]]
    assert list(ap.waves(params, dict.fromkeys(params, 4), max_bytes=80)) == [[g] for g in range(5)]
    shared = np.zeros(10)
    assert ap.params_nbytes({1: {"runs": {0: shared, 1: shared}}}) == 80


def test_classes_are_told_apart(spark, sf001):
    got = multiclass.one_vs_rest_svm_job(spark, sf001).toPandas()
    assert (got.groupby("dataset_id").size() == 20).all()
    totals = got.groupby(["dataset_id", "split"])[["n_rows", "n_predicted", "n_correct"]].sum()
    assert (totals["n_rows"] == totals["n_predicted"]).all()
    commonest = got.groupby(["dataset_id", "split"])["n_rows"].max()
    assert (totals["n_correct"].groupby("split").sum() > commonest.groupby("split").sum()).all()
