"""Feature scaling, repeated examples and decision thresholds."""

from __future__ import annotations

import numpy as np
import pytest

from kernelframe.plans import evaluation_jobs

from .helpers import assert_frames_match, duckdb_query

SCHEMA = "dataset_id long, example_id long, split string, label double, features array<double>"


def test_decision_thresholds_match_sql(spark, sf001):
    got = evaluation_jobs.decision_threshold_job(spark, sf001).toPandas()
    assert_frames_match(got, duckdb_query(sf001, evaluation_jobs.DECISION_THRESHOLD_SQL), ["model_id"])
    assert (got.val_auc_hard.dropna() >= 0.5).all()
