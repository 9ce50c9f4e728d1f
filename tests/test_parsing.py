"""LIBSVM and comma-separated parsing on small hand-made lines, including broken ones."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from kernelframe.sources import csv as csv_source
from kernelframe.sources import libsvm as libsvm_source
from kernelframe.sources.tables import SCHEMAS

T0 = dt.datetime(2026, 1, 1, 12, 0, 0)


def _datasets(spark, rows):
    full = [(d, f"set{d}", fmt, width, scheme, None, None, 1.0, 1.0, 2, T0, None)
            for d, fmt, width, scheme in rows]
    return spark.createDataFrame(full, SCHEMAS["datasets"])


def _lines(spark, rows):
    return spark.createDataFrame(rows, SCHEMAS["libsvm_lines"])


# Lines made up for the test: good, label-only, commented and deliberately broken ones.
LIBSVM_ROWS = [
    (1, 7, "s/train/a.svm", 1, "+1 1:1 3:0.5", T0),
    (2, 7, "s/train/a.svm", 2, "-1 2:2", T0),
    (3, 7, "s/train/a.svm", 3, "-1", T0),
    (4, 7, "s/train/a.svm", 4, "  +1\t1:2  4:1 # trailing comment\r", T0),
    (5, 7, "s/test/b.svm", 1, "1 0:1", T0),
    (6, 7, "s/test/b.svm", 2, "1 3:1 2:1", T0),
    (7, 7, "s/test/b.svm", 3, "1 5:1", T0),
    (8, 7, "s/test/b.svm", 4, "1 2:nan", T0),
    (9, 7, "s/test/b.svm", 5, "1 x7:?", T0),
    (10, 7, "s/test/b.svm", 6, "0 1:1", T0),
    (11, 7, "s/test/b.svm", 7, "# only a comment", T0),
    (12, 7, "s/test/b.svm", 8, "   ", T0),
    (1, 7, "s/train/a.svm", 1, "+1 1:1 3:0.5", T0),
    (2, 7, "s/train/a.svm", 2, "-1 2:3", T0 + dt.timedelta(days=1)),
]


def test_libsvm_parse_and_errors(spark):
    ds = _datasets(spark, [(7, "libsvm", 4, "signed")])
    got = {(r["line_id"], r["loaded_at"]): r for r in
           libsvm_source.read_libsvm(_lines(spark, LIBSVM_ROWS), ds).collect()}
    assert len(got) == 11
    by_id = {k[0]: r for k, r in got.items() if k[1] == T0}
    assert by_id[1]["label"] == 1.0 and by_id[1]["indices"] == [1, 3] and by_id[1]["entry_values"] == [1.0, 0.5]
    assert by_id[1]["split"] == "train" and by_id[5]["split"] == "test"
    assert by_id[3]["indices"] == [] and by_id[3]["error"] is None
    assert by_id[4]["indices"] == [1, 4] and by_id[4]["error"] is None
    assert [by_id[i]["error"] for i in (5, 6, 7, 8, 9, 10)] == [
        "index_zero", "not_ascending", "above_width", "non_finite", "bad_token", "bad_label"]
    assert by_id[5]["label"] is None and by_id[5]["indices"] is None


def test_densify_takes_latest_good_version(spark):
    ds = _datasets(spark, [(7, "libsvm", 4, "signed")])
    dense = {r["line_id"]: r for r in libsvm_source.densify_features(_lines(spark, LIBSVM_ROWS), ds).collect()}
    assert dense[1]["features"] == [1.0, 0.0, 0.5, 0.0]
    assert dense[2]["features"] == [0.0, 3.0, 0.0, 0.0]
    assert dense[3]["features"] == [0.0, 0.0, 0.0, 0.0]
    assert 5 not in dense


def test_label_encoding(spark):
    ds = _datasets(spark, [(7, "libsvm", 4, "signed"), (8, "libsvm", 4, "zero_one")])
    rows = LIBSVM_ROWS + [(20, 8, "z/train/a.svm", 1, "1 1:1", T0), (21, 8, "z/train/a.svm", 2, "0 1:1", T0)]
    got = {r["dataset_id"]: r for r in libsvm_source.label_encoding_check(_lines(spark, rows), ds).collect()}
    assert got[7]["encoding"] == "signed" and got[7]["matches"]
    assert got[8]["label_values"] == [0.0, 1.0] and got[8]["encoding"] == "zero_one"


# Comma-separated lines made up for the test, with a header and broken rows.
CSV_ROWS = [
    (1, 9, "c/train/p.csv", 1, "label,x1,x2", T0),
    (2, 9, "c/train/p.csv", 2, "1,0.5,2", T0),
    (3, 9, "c/train/p.csv", 3, " 0 , 1e-1, -3 \r", T0),
    (4, 9, "c/train/p.csv", 4, "1,2", T0),
    (5, 9, "c/train/p.csv", 5, "1,?,2", T0),
    (6, 9, "c/train/p.csv", 6, "2,1,1", T0),
    (7, 9, "c/train/p.csv", 7, "1,1e400,1", T0),
    (8, 9, "c/test/q.csv", 1, "", T0),
    (9, 9, "c/test/q.csv", 2, "1;2;3", T0),
    (10, 9, "c/test/q.csv", 3, '"1",2,3', T0),
    (11, 9, "c/test/q.csv", 4, "0,4,5", T0),
]


def test_csv_parse_and_errors(spark):
    ds = _datasets(spark, [(9, "csv", None, "zero_one")])
    lines = spark.createDataFrame(CSV_ROWS, SCHEMAS["csv_lines"])
    got = {r["line_id"]: r for r in csv_source.read_labeled_csv(lines, ds).collect()}
    assert set(got) == {2, 3, 4, 5, 6, 7, 9, 10, 11}
    assert got[2]["features"] == [0.5, 2.0] and got[2]["label"] == 1.0
    assert got[3]["features"] == [0.1, -3.0] and got[3]["label"] == 0.0
    assert {i: got[i]["error"] for i in (4, 5, 6, 7, 9, 10)} == {
        4: "wrong_width", 5: "bad_number", 6: "bad_label", 7: "bad_number", 9: "wrong_width", 10: "bad_number"}
    examples = {r["line_id"]: r["label"] for r in csv_source.csv_examples(csv_source.parse_csv_lines(lines, ds))
                .collect()}
    assert examples == {2: 1.0, 3: -1.0, 11: -1.0}


def test_multiclass_threshold(spark):
    ds = spark.createDataFrame([(4, "m", "csv", None, "multiclass", 5.0, None, 1.0, 1.0, 2, T0, None)],
                               SCHEMAS["datasets"])
    rows = [(1, 4, "m/train/a.csv", 1, "7,1", T0), (2, 4, "m/train/a.csv", 2, "7.0,1", T0),
            (3, 4, "m/train/a.csv", 3, "4,1", T0), (4, 4, "m/train/a.csv", 4, "5,1", T0)]
    lines = spark.createDataFrame(rows, SCHEMAS["csv_lines"])
    got = {r["line_id"]: r["label"] for r in csv_source.binarize_labels(lines, ds).collect()}
    assert got == {1: 1.0, 2: 1.0, 3: -1.0, 4: 1.0}


@pytest.mark.parametrize("name", ["read_libsvm", "read_labeled_csv", "validate_matrix_rows"])
def test_odd_tables_parse(spark, name):
    import os

    from .conftest import data_root

    odd = os.path.join(data_root(), "odd")
    from kernelframe.sources import matrix

    job = {"read_libsvm": libsvm_source.read_libsvm_table, "read_labeled_csv": csv_source.read_labeled_csv_table,
           "validate_matrix_rows": matrix.validate_matrix_rows_table}[name]
    df = job(spark, odd)
    problem = F.col("error" if name != "validate_matrix_rows" else "reason")
    assert df.where(problem.isNull()).count() > 0
    assert df.where(problem.isNotNull()).count() > 0
