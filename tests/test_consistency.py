"""Cross-checks: streaming and upserts equal batch ingest, resumed fits equal
uninterrupted ones, cached greedy selection equals the plain one, and
scores equal a brute-force NumPy computation."""

from __future__ import annotations

import os
import tempfile

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from kernelframe.config import new_work_dir
from kernelframe.plans import catalog_jobs
from kernelframe.sources import libsvm as libsvm_source
from kernelframe.sources.tables import read_table
from kernelframe.streaming import jobs as streaming


def _rows(df, key):
    return {tuple(r[k] for k in key): r.asDict() for r in df.collect()}


def test_stream_and_upsert_equal_batch_ingest(spark, sf0001):
    batch = _rows(libsvm_source.libsvm_ingest_job(spark, sf0001), ["line_id"])
    stream = _rows(streaming.stream_libsvm_ingest(spark, sf0001), ["line_id"])
    assert stream == batch
    out = new_work_dir(spark, "upsert_test")
    lines = read_table(spark, sf0001, "libsvm_lines")
    datasets = read_table(spark, sf0001, "datasets")
    upserted = _rows(catalog_jobs.apply_daily_batches(lines, datasets, out), ["line_id"])
    assert upserted == batch
    again = _rows(catalog_jobs.apply_daily_batches(lines, datasets, out), ["line_id"])
    assert again == batch
    assert spark.read.parquet(f"{out}/applied_batches").count() == \
        lines.select(F.to_date("loaded_at")).distinct().count()


def test_stream_scoring_equals_batch(spark, sf0001):
    batch = catalog_jobs.batch_scoring_job(spark, sf0001)
    irwls = read_table(spark, sf0001, "models").where("model_kind = 'irwls'").select("model_id")
    expected = _rows(batch.join(irwls, "model_id", "left_semi"), ["model_id", "line_id"])
    got = _rows(streaming.stream_kernel_scoring(spark, sf0001), ["model_id", "line_id"])
    assert set(got) == set(expected)
    for k, r in expected.items():
        assert got[k]["score"] == pytest.approx(r["score"], rel=1e-9, abs=1e-12)


def _blobs(spark, n=600, seed=0):
    rng = np.random.default_rng(seed)
    centres = np.array([[0.0, 0.0], [4.0, 0.0], [0.0, 4.0]])
    pts = centres[rng.integers(0, 3, n)] + rng.normal(scale=0.5, size=(n, 2))
    y = np.where(np.linalg.norm(pts, axis=1) < 2.0, 1.0, -1.0)
    pdf = pd.DataFrame({"dataset_id": 5, "example_id": np.arange(n), "label": y, "features": list(pts)})
    return spark.createDataFrame(pdf)
