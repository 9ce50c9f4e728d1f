"""Trainers on small made-up rows, compared with direct calculations."""

from __future__ import annotations

import glob

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from kernelframe.functions import arrow_passes as ap
from kernelframe.functions.vectors import unpacked, vector_column
from kernelframe.plans.grouped import data_partitions, grouped_frame


def _frame(spark, groups: dict[int, tuple[np.ndarray, np.ndarray]], partitions: int = 4):
    rows = [(g, i, float(label), [float(v) for v in x]) for g, (X, y) in groups.items() for i, (x, label) in enumerate(zip(X, y))]
    data = spark.createDataFrame(rows, "dataset_id long, example_id long, label double, features array<double>")
    return grouped_frame(data, "dataset_id", rid="example_id", partitions=partitions).cache()


def test_partitions_follow_the_input(spark, tmp_path):
    sizes = []
    for n in (20_000, 200_000):
        spark.range(n).select(F.rand(1).alias("x")).repartition(2).write.parquet(f"{tmp_path}/{n}")
        rows = spark.read.parquet(f"{tmp_path}/{n}").select(F.lit(1).alias("g"), F.lit(1.0).alias("label"), F.array("x").alias("features"))
        sizes.append(data_partitions(rows, 10_000))
        assert grouped_frame(rows, "g").rdd.getNumPartitions() == data_partitions(rows)
    assert sizes[1] == pytest.approx(10 * sizes[0], rel=0.1) and sizes[0] > 8


@pytest.mark.parametrize("tasks", [4, 5000])
def test_vectors_added_in_the_cluster_equal_those_added_here(spark, monkeypatch, tasks):
    rng = np.random.default_rng(1)
    frame = _frame(spark, {g: (rng.normal(size=(50, 3)), np.ones(50)) for g in (1, 2)})
    params = {g: {"candidates": rng.normal(size=(7, 3)), "gamma": 0.5} for g in (1, 2)}
    run = lambda: ap.group_sums(frame, params, "density", 7, {1: 7, 2: 7}, partitions=tasks)
    here = ap.group_sums(frame, params, "density", 7, {1: 7, 2: 7})
    monkeypatch.setattr(ap, "RAW_PARTIALS_LIMIT", 0)
    added = run()
    assert here.keys() == added.keys() == {1, 2}
    assert all(added[g][0] == pytest.approx(here[g][0]) for g in here)
    partials = spark.createDataFrame([(1, 0, [0, 2], [1.0, 2.0]), (1, 0, [2], [3.0])], ap.PARTIALS_SCHEMA)
    summed = ap.sum_partials(partials, 4, tasks)
    assert [tuple(r) for r in summed.collect()] == [(1, 0, [0, 2], [1.0, 5.0])]
    assert "Generate" not in summed._jdf.queryExecution().toString()


def test_passes_are_split_at_the_limits(spark, monkeypatch):
    frame = _frame(spark, {g: (np.eye(3) * g, np.ones(3)) for g in (1, 2, 3)})
    params = {g: {"candidates": np.eye(3), "gamma": 0.1} for g in (1, 2, 3)}
    whole = ap.group_sums(frame, params, "density", 3, dict.fromkeys(params, 3))
    limited = ap.waves
    monkeypatch.setattr(ap, "waves", lambda p, sizes: limited(p, sizes, max_values=4))
    parts = ap.group_sums(frame, params, "density", 3, dict.fromkeys(params, 3))
    assert all(parts[g][0].tolist() == whole[g][0].tolist() for g in (1, 2, 3))


def test_wide_sparse_vectors_stay_small_and_whole(spark):
    rng = np.random.default_rng(4)
    wide = [np.where(rng.random(3000) < 0.01, rng.normal(size=3000), 0.0).tolist() for _ in range(20)]
    vectors = wide + [[0.0, -0.0, 0.0], [1.0, 0.0, 2.0], [0.0] * 4, []]
    rows = spark.createDataFrame([(i // 20, i, 1.0, v) for i, v in enumerate(vectors)],
                                 "g long, i long, label double, features array<double>")
    frame = grouped_frame(rows, "g", rid="i", partitions=2)
    assert frame.agg(F.max(F.size("x.entries"))).first()[0] < 100
    back = frame.select("rid", unpacked(frame, "x").alias("x")).orderBy("rid").collect()
    assert [repr(r["x"]) for r in back] == [repr(v) for v in vectors]
    column = vector_column(frame.where("gid = 0").orderBy("rid").select("x").toArrow()["x"])
    np.testing.assert_array_equal(column.rows(np.array([3, 0, 19])), np.array(wide)[[3, 0, 19]])
