"""Explicit schemas for the raw tables and a reader that applies them.

Reading with a declared schema keeps a job from depending on schema
inference and lets Parquet prune columns and push filters into the scan.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kernelframe.config import checkpoint_root

_L = T.LongType()
_I = T.IntegerType()
_D = T.DoubleType()
_S = T.StringType()
_TS = T.TimestampType()
_VEC = T.ArrayType(T.DoubleType())


def _schema(*fields) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


SCHEMAS: dict[str, T.StructType] = {
    "datasets": _schema(
        ("dataset_id", _L), ("name", _S), ("file_format", _S), ("n_features", _I),
        ("label_scheme", _S), ("class_threshold", _D), ("n_folds", _I), ("sigma", _D),
        ("c_param", _D), ("n_centers", _I), ("registered_at", _TS), ("notes", _S)),
    "libsvm_lines": _schema(
        ("line_id", _L), ("dataset_id", _L), ("file_name", _S), ("line_no", _L),
        ("text", _S), ("loaded_at", _TS)),
    "csv_lines": _schema(
        ("line_id", _L), ("dataset_id", _L), ("file_name", _S), ("line_no", _L),
        ("text", _S), ("loaded_at", _TS)),
    "matrix_rows": _schema(
        ("row_id", _L), ("dataset_id", _L), ("block", _S), ("row_index", _L),
        ("label", _D), ("features", _VEC)),
    "fold_masks": _schema(
        ("row_id", _L), ("fold", _I), ("in_train", T.ByteType()), ("in_val", T.ByteType())),
    "models": _schema(
        ("model_id", _L), ("dataset_id", _L), ("model_kind", _S), ("gamma", _D),
        ("n_centers", _I), ("intercept", _D), ("linear_weights", _VEC),
        ("label_scheme", _S), ("trained_at", _TS)),
    "model_centers": _schema(
        ("model_id", _L), ("basis_id", _I), ("center", _VEC), ("weight", _D)),
    "scored_rows": _schema(
        ("score_id", _L), ("model_id", _L), ("split", _S), ("label", _D), ("score", _D),
        ("scored_at", _TS), ("received_at", _TS)),
    "lineitem": _schema(
        ("l_orderkey", _L), ("l_partkey", _L), ("l_suppkey", _L), ("l_linenumber", _I),
        ("l_quantity", _D), ("l_extendedprice", _D), ("l_discount", _D), ("l_tax", _D),
        ("l_returnflag", _S), ("l_linestatus", _S), ("l_shipdate", _TS)),
    "documents": _schema(
        ("doc_id", _L), ("text", _S), ("lang", _S), ("source", _S), ("n_chars", _L)),
    "labels": _schema(("doc_id", _L), ("quality", _I), ("toxic", _I)),
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table of a data folder with its declared schema."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(data_dir, name))


def state_dir(spark: SparkSession, data_dir: str, job: str, growing: str, fixed: tuple[str, ...]) -> str:
    """Shared folder in which a job over a growing table finds what it did before.

    It stays the same while files are added to ``growing``.  If that table's
    oldest file or anything of the ``fixed`` tables is written anew, the job
    gets another folder and starts afresh.  Only file names and times are read.
    """
    def files(name: str) -> DataFrame:
        return read_table(spark, data_dir, name).select(
            F.struct("_metadata.file_modification_time", "_metadata.file_path").alias("file"))

    parts = [data_dir.rstrip("/"), files(growing).agg(F.min("file").cast("string")).first()[0]]
    parts += [files(name).agg(F.array_sort(F.collect_set("file")).cast("string")).first()[0] for name in fixed]
    digest = hashlib.sha256(repr(parts).encode()).hexdigest()[:16]
    return f"{checkpoint_root(spark)}/kernelframe/{job}-{digest}"


def write_partitioned(df: DataFrame, path: str, *by: str) -> DataFrame:
    """Write a table in folders by the given columns and return it read back.

    Rows are gathered by folder first, and large folders split, so that the
    number of files follows the data and not the number of tasks times folders.
    It is read with its own schema, so that the columns in folder names keep
    their types.
    """
    df.hint("rebalance", *by).write.mode("overwrite").partitionBy(*by).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)
