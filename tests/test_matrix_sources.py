"""Matrix-source jobs against plain SQL over the raw tables."""

from __future__ import annotations

import pytest

from kernelframe.sources import matrix

from .helpers import assert_frames_match, duckdb_query

CASES = [
    (matrix.validate_matrix_rows_table, matrix.VALIDATE_MATRIX_ROWS_SQL, ["row_id"]),
    (matrix.dataset_profile_table, matrix.DATASET_PROFILE_SQL, ["dataset_id", "block"]),
    (matrix.fold_split_table, matrix.FOLD_SPLIT_SQL, ["row_id", "fold"]),
    (matrix.labels_to_signed_table, matrix.LABELS_TO_SIGNED_SQL, ["row_id"]),
    (matrix.labels_to_binary_table, matrix.LABELS_TO_BINARY_SQL, ["row_id"]),
]


@pytest.mark.parametrize("job,sql,keys", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf001, job, sql, keys):
    actual = job(spark, sf001).toPandas()
    expected = duckdb_query(sf001, sql)
    assert_frames_match(actual, expected, keys)


def test_intercept_features_round_trip(spark, sf0001):
    from pyspark.sql import functions as F

    rows = matrix.intercept_features_table(spark, sf0001)
    valid = matrix.validate_matrix_rows_table(spark, sf0001).where("reason is null")
    assert rows.count() == valid.count()
    raw = spark.read.parquet(f"{sf0001}/matrix_rows.parquet").select("row_id", F.col("features").alias("x"))
    back = rows.join(raw, "row_id").where(F.slice("features", 2, 100000) != F.col("x"))
    assert back.count() == 0
    assert rows.where(F.col("features")[0] != 1.0).count() == 0
