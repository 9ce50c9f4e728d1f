"""Scored-row metrics against plain SQL, plus the laws they must obey."""

from __future__ import annotations

import pandas as pd
import pytest
from pyspark.sql import functions as F

from kernelframe.operators import metrics
from kernelframe.plans import evaluation_jobs as ev
from kernelframe.plans import model_jobs

from .helpers import assert_frames_match, duckdb_query

CASES = [
    (ev.roc_auc_table, ev.ROC_AUC_SQL, ["model_id", "split"]),
    (ev.roc_curve_table, ev.ROC_CURVE_SQL, ["model_id", "split", "threshold"]),
    (ev.sign_accuracy_table, ev.SIGN_ACCURACY_SQL, ["model_id", "split"]),
    (ev.hard_prediction_auc_table, ev.HARD_PREDICTION_AUC_SQL, ["model_id", "split"]),
    (ev.evaluation_report_job, ev.EVALUATION_REPORT_SQL, ["model_id", "split"]),
    (model_jobs.predict_class_table, ev.PREDICT_CLASS_SQL, ["score_id"]),
]


@pytest.mark.parametrize("job,sql,keys", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf001, job, sql, keys):
    actual = job(spark, sf001).toPandas()
    expected = duckdb_query(sf001, sql)
    assert_frames_match(actual, expected, keys, rel=1e-9)


def _toy(spark, rows):
    df = spark.createDataFrame(pd.DataFrame(rows, columns=["g", "label", "score"]))
    return metrics.labelled_scores(df)


def test_tie_and_zero_score(spark):
    rows = [(1, 1.0, 0.9), (1, 1.0, 0.5), (1, -1.0, 0.5), (1, 1.0, 0.0), (1, -1.0, -0.2), (1, -1.0, -1.0)]
    clean = _toy(spark, rows)
    auc = metrics.roc_auc(clean, ["g"]).collect()[0]
    assert auc["auc"] == pytest.approx(5 / 6)
    acc = metrics.sign_accuracy(clean, ["g"]).collect()[0]
    assert acc["accuracy"] == pytest.approx(2 / 3)
    hard = metrics.hard_prediction_auc(clean, ["g"]).collect()[0]
    assert hard["auc_hard"] == pytest.approx(2 / 3)
    curve = sorted((r["fpr"], r["tpr"]) for r in metrics.roc_curve(clean, ["g"]).collect())
    expected = [(0, 1 / 3), (1 / 3, 2 / 3), (1 / 3, 1), (2 / 3, 1), (1, 1)]
    assert [v for p in curve for v in p] == pytest.approx([v for p in expected for v in p])


def test_auc_laws_and_bucketing(spark):
    import numpy as np
    rng = np.random.default_rng(3)
    n = 3000
    label = np.where(rng.random(n) < 0.3, 1.0, -1.0)
    score = np.round(rng.normal(size=n) + label * 0.7, 1)
    rows = [(int(i % 2), float(a), float(b)) for i, (a, b) in enumerate(zip(label, score))]
    clean = _toy(spark, rows)
    exact = {r["g"]: r["auc"] for r in metrics.roc_auc(clean, ["g"], buckets=1).collect()}
    bucketed = {r["g"]: r["auc"] for r in metrics.roc_auc(clean, ["g"], buckets=37).collect()}
    assert exact == pytest.approx(bucketed, rel=1e-12)
    neg = clean.withColumn("score", -F.col("score"))
    flipped = {r["g"]: r["auc"] for r in metrics.roc_auc(neg, ["g"]).collect()}
    for g in exact:
        assert flipped[g] == pytest.approx(1 - exact[g], rel=1e-12)
    approx = {r["g"]: r["auc"] for r in metrics.approx_roc_auc(clean, ["g"]).collect()}
    assert approx == pytest.approx(exact, rel=0.01)


def test_one_class_group_has_null_auc(spark):
    clean = _toy(spark, [(1, 1.0, 0.2), (1, 1.0, 0.4)])
    assert metrics.roc_auc(clean, ["g"]).collect()[0]["auc"] is None
