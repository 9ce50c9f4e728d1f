"""Paths taken for large inputs give the results of those taken for small ones."""

from __future__ import annotations

import math
import re

import pytest
from pyspark.sql import functions as F
from kernelframe.operators.upsert import merge_batch, read_latest
from kernelframe.plans import catalog_jobs
from kernelframe.sources import csv as csv_source
from kernelframe.sources import libsvm, matrix
from kernelframe.sources.tables import read_table, write_partitioned

EXAMPLES = "dataset_id long, example_id long, split string, label double, features array<double>"
MODELS = ("model_id long, dataset_id long, model_kind string, gamma double, n_centers int, intercept double, "
          "linear_weights array<double>, label_scheme string")


@pytest.fixture(scope="module")
def small_models(spark):
    examples = spark.createDataFrame([(1, i, "train", 1.0, [i * 0.3, 1.0 - i]) for i in range(5)], EXAMPLES)
    kinds = [("kernel_sgd", 0.5, 0.25, None), ("hybrid_sgd", 0.5, 0.5, [1.0, 2.0]), ("linear_svm", None, 9.0, [1.0, -1.0]),
             ("logistic", None, 9.0, [0.5, 0.5])]
    models = spark.createDataFrame([(n, 1, kind, gamma, 2 if gamma else None, intercept, weights, "signed")
                                    for n, (kind, gamma, intercept, weights) in enumerate(kinds)], MODELS)
    centers = spark.createDataFrame([(m, b, [float(b), 0.5], 1.0 + b) for m in (0, 1) for b in (0, 1)],
                                    "model_id long, basis_id int, center array<double>, weight double")
    return examples, models, centers


def test_libsvm_lines_are_not_parsed_again_per_entry(spark):
    datasets = spark.createDataFrame([(1, 5000, "signed", "libsvm")],
                                     "dataset_id long, n_features int, label_scheme string, file_format string")
    texts = ["1 " + " ".join(f"{i}:{i}.5" for i in range(1, 4001)), "1 1:2 3:1 2:1", "1 0:1", "-1 6000:1", "1 1:nan", "-1"]
    lines = spark.createDataFrame([(i, 1, "a/train/x.svm", i, t) for i, t in enumerate(texts)],
                                  "line_id long, dataset_id long, file_name string, line_no long, text string"
                                  ).withColumn("loaded_at", F.lit("2025-01-01").cast("timestamp"))
    parsed = libsvm.parse_libsvm_lines(lines, datasets)
    rows = {r["line_id"]: r for r in parsed.collect()}
    assert [rows[i]["error"] for i in range(6)] == [None, "not_ascending", "index_zero", "above_width", "non_finite", None]
    assert len(rows[0]["indices"]) == 4000 and rows[0]["entry_values"][-1] == 4000.5
    plan = parsed.where("error is null")._jdf.queryExecution().optimizedPlan().toString()
    for body in re.findall(r"lambdafunction\(CASE WHEN.*?END", plan):
        assert "regexp" not in body


def test_copies_and_versions_of_lines_share_one_shuffle(spark, sf0001):
    lines, datasets = read_table(spark, sf0001, "libsvm_lines"), read_table(spark, sf0001, "datasets")
    latest = libsvm.latest_good_versions(libsvm.parse_libsvm_lines(lines, datasets))
    plan = latest._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1


def test_written_tables_keep_long_ids(spark, sf0001):
    for job in (libsvm.libsvm_ingest_job, csv_source.csv_ingest_job, matrix.matrix_fold_ingest_job):
        assert dict(job(spark, sf0001).dtypes)["dataset_id"] == "bigint"
    assert dict(catalog_jobs.batch_scoring_job(spark, sf0001).dtypes)["model_id"] == "bigint"


def test_latest_version_wins_in_any_order(spark, tmp_path):
    schema = spark.createDataFrame([], "k long, v string, at int").schema
    table = f"{tmp_path}/table"
    assert read_latest(spark, table, schema, ["k"], "at").count() == 0
    for batch, rows in [(2, [(1, "new", 5), (2, "b", 1)]), (1, [(1, "old", 3), (3, "c", 1)]), (2, [(1, "new", 5), (2, "b", 1)])]:
        merge_batch(spark.createDataFrame(rows, schema), table, batch)
    got = {r["k"]: r["v"] for r in read_latest(spark, table, schema, ["k"], "at").collect()}
    assert got == {1: "new", 2: "b", 3: "c"}


def test_a_backlog_of_days_takes_few_passes(spark, monkeypatch, tmp_path):
    datasets = spark.createDataFrame([(1, 5, "signed", "libsvm")],
                                     "dataset_id long, n_features int, label_scheme string, file_format string")
    versions = [(i % 4, 1, "a/train/x.svm", i % 4, f"1 1:{i}" if i % 3 else "bad", f"2025-01-{i + 1:02d}") for i in range(12)]
    lines = spark.createDataFrame(versions, "line_id long, dataset_id long, file_name string, line_no long, text string, "
                                            "loaded_at string").withColumn("loaded_at", F.col("loaded_at").cast("timestamp"))
    parsed, parse = [], libsvm.parse_libsvm_lines
    monkeypatch.setattr(libsvm, "parse_libsvm_lines", lambda *given: parsed.append(1) or parse(*given))
    passes = []
    for most in (20_000_000, 5):
        monkeypatch.setattr(catalog_jobs, "LINES_TOGETHER", most)
        parsed.clear()
        table = catalog_jobs.apply_daily_batches(lines, datasets, f"{tmp_path}/{most}")
        assert {r["line_id"]: r["entry_values"] for r in table.collect()} == {0: [8.0], 1: [5.0], 2: [10.0], 3: [11.0]}
        assert spark.read.parquet(f"{tmp_path}/{most}/quarantine").count() == 4
        passes.append(len(parsed) - 1)
    assert passes == [1, 3]


def test_partitioned_tables_have_few_files(spark, tmp_path):
    rows = spark.range(0, 4000, 1, 50).select("id", (F.col("id") % 20).alias("part"))
    back = write_partitioned(rows, f"{tmp_path}/table", "part")
    assert len(list(tmp_path.glob("table/part=*/*.parquet"))) <= 40 and back.distinct().count() == 4000
