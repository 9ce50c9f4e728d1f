"""Streams give the same tables however their input is cut into files and micro-batches."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from kernelframe.config import new_work_dir
from kernelframe.plans import catalog_jobs
from kernelframe.sources.libsvm import libsvm_ingest_job
from kernelframe.sources.tables import read_table, state_dir
from kernelframe.streaming import jobs

TABLES = ["datasets", "models", "model_centers", "libsvm_lines", "scored_rows"]


def key(row):
    return tuple(str(x) for x in row)


@pytest.fixture(scope="module")
def layouts(spark, sf0001, tmp_path_factory):
    """The tables as single files, and as folders of shuffled part files."""
    folder = str(tmp_path_factory.mktemp("tables"))
    for name in TABLES:
        table = read_table(spark, sf0001, name)
        parts = 4 if name in ("libsvm_lines", "scored_rows") else 1
        table.orderBy(F.xxhash64(*table.columns[:2])).repartition(parts).write.parquet(f"{folder}/{name}.parquet")
    return sf0001, folder


@pytest.mark.parametrize("run", [jobs.run_scored_rows_sink, jobs.run_windowed_evaluation_stream,
                                 jobs.run_libsvm_ingest_stream, jobs.run_kernel_scoring_stream])
def test_files_folders_and_restarts_agree(spark, layouts, monkeypatch, run):
    one_file, folder = layouts
    want = sorted(map(key, run(spark, one_file, new_work_dir(spark, "stream")).collect()))
    monkeypatch.setattr(jobs.read_stream, "__defaults__", (1,))
    out = new_work_dir(spark, "stream")
    got = run(spark, folder, out)
    shorten = lambda rows: sorted(tuple(x[:12] for x in key(r)) for r in rows)
    assert want and shorten(got.collect()) == sorted(tuple(x[:12] for x in r) for r in want)
    assert run(spark, folder, out).count() == len(want)


def test_sink_keeps_every_clean_event(spark, layouts):
    rows = read_table(spark, layouts[1], "scored_rows").dropDuplicates(["score_id"])
    schemes = read_table(spark, layouts[1], "models").select("model_id", "label_scheme")
    fits = F.when(F.col("label_scheme") == "signed", F.col("label").isin(-1.0, 1.0)).otherwise(F.col("label").isin(0.0, 1.0))
    clean = rows.join(schemes, "model_id").where(fits & F.col("score").isNotNull() & ~F.isnan("score"))
    landed = jobs.run_scored_rows_sink(spark, layouts[1], new_work_dir(spark, "stream"))
    assert landed.count() == clean.count()


@pytest.mark.parametrize("job", [catalog_jobs.example_upsert_job, jobs.stream_libsvm_ingest])
def test_jobs_go_on_where_they_stopped(spark, layouts, tmp_path, job):
    """A second run over the same folder finds the state of the first and adds what arrived since."""
    folder, lines = str(tmp_path), read_table(spark, layouts[0], "libsvm_lines")
    days = [r["d"] for r in lines.select(F.to_date("loaded_at").alias("d")).distinct().orderBy("d").limit(3).collect()]
    lines = lines.where(F.to_date("loaded_at").isin(days))
    read_table(spark, layouts[0], "datasets").write.parquet(f"{folder}/datasets.parquet")
    lines.where("line_id % 2 = 0").coalesce(1).write.parquet(f"{folder}/libsvm_lines.parquet")
    where = lambda: state_dir(spark, folder, "job", "libsvm_lines", ("datasets",))
    before, first = where(), {key(r) for r in job(spark, folder).collect()}
    assert {key(r) for r in job(spark, folder).collect()} == first
    lines.where("line_id % 2 = 1").coalesce(1).write.mode("append").parquet(f"{folder}/libsvm_lines.parquet")
    both = {key(r) for r in job(spark, folder).collect()}
    assert where() == before and first < both
    assert both == {key(r) for r in libsvm_ingest_job(spark, folder).collect()}
    read_table(spark, layouts[0], "datasets").write.mode("overwrite").parquet(f"{folder}/datasets.parquet")
    assert where() != before
