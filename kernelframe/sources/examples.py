"""The unified example table every trainer reads.

LIBSVM, comma-separated and matrix datasets become one table of
``dataset_id, example_id, split, label, features`` with -1/+1 labels and dense
vectors of each dataset's width.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kernelframe.config import new_work_dir
from kernelframe.sources import csv as csv_source
from kernelframe.sources import libsvm as libsvm_source
from kernelframe.sources.matrix import valid_matrix_examples
from kernelframe.sources.tables import read_table, write_partitioned

EXAMPLE_COLUMNS = ["dataset_id", "example_id", "split", "label", "features"]


def training_examples(libsvm_lines: DataFrame, csv_lines: DataFrame, matrix_rows: DataFrame,
                      datasets: DataFrame) -> DataFrame:
    """One dense example per line or valid matrix row, labels -1/+1, split 'train' or 'test'."""
    lib = libsvm_source.libsvm_examples(libsvm_source.parse_libsvm_lines(libsvm_lines, datasets), datasets)
    lib = libsvm_source.densify(lib, datasets).select(
        "dataset_id", F.col("line_id").alias("example_id"), "split", "label", "features")
    csv = csv_source.csv_examples(csv_source.parse_csv_lines(csv_lines, datasets)).select(
        "dataset_id", F.col("line_id").alias("example_id"), "split", "label", "features")
    mat = valid_matrix_examples(matrix_rows, datasets)
    return lib.unionByName(csv).unionByName(mat).select(*EXAMPLE_COLUMNS)


def examples_for(spark: SparkSession, data_dir: str, dataset_ids: DataFrame | None = None) -> DataFrame:
    """The example table of a data folder, optionally only for some datasets.

    ``dataset_ids`` (a one-column frame) is applied as a semi-join on the raw
    line tables, so datasets nobody asked for are never parsed.
    """
    def restrict(df: DataFrame) -> DataFrame:
        return df if dataset_ids is None else df.join(dataset_ids, "dataset_id", "left_semi")

    return training_examples(restrict(read_table(spark, data_dir, "libsvm_lines")),
                             restrict(read_table(spark, data_dir, "csv_lines")),
                             restrict(read_table(spark, data_dir, "matrix_rows")),
                             read_table(spark, data_dir, "datasets"))


def write_examples(examples: DataFrame, out_dir: str) -> DataFrame:
    """Write the example table by dataset and split and return the written table."""
    return write_partitioned(examples, f"{out_dir}/examples", "dataset_id", "split").select(*EXAMPLE_COLUMNS)


def training_examples_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and write the unified example table of a data folder."""
    return write_examples(examples_for(spark, data_dir), new_work_dir(spark, "training_examples"))
