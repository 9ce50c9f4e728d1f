"""Comma-separated ``label,f1,...,fd`` lines: parsing, width inference and ingest.

A dataset's width is not declared; it is the most frequent field count of its
lines minus one.  That is a small keyed aggregation (dataset, field count),
combined map-side, joined back to the lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kernelframe.config import new_work_dir, shuffle_partitions
from kernelframe.functions.columns import (
    MULTICLASS,
    NUMBER_PATTERN,
    label_in_scheme,
    signed_label,
    split_from_path,
    trim_all,
)
from kernelframe.sources.tables import read_table, write_partitioned

EXAMPLE_COLUMNS = ["line_id", "dataset_id", "split", "line_no", "label", "features"]


def _csv_fields(lines: DataFrame) -> DataFrame:
    """Distinct non-empty, non-header lines with their trimmed fields."""
    return (lines.select("line_id", "dataset_id", "file_name", "line_no", "text")
            .repartition(shuffle_partitions(lines.sparkSession), "line_id")
            .dropDuplicates(["line_id"])
            .withColumn("clean", trim_all(F.col("text")))
            .where(F.col("clean") != "")
            .withColumn("fields", F.transform(F.split("clean", ","), lambda f: trim_all(f)))
            .where(F.lower(F.col("fields").getItem(0)) != "label")
            .withColumn("n_fields", F.size("fields")))


def infer_widths(fields: DataFrame) -> DataFrame:
    """Per dataset, the most frequent field count minus one (ties: the larger count)."""
    return (fields.groupBy("dataset_id", "n_fields").count()
            .groupBy("dataset_id")
            .agg(F.max_by("n_fields", F.struct("count", "n_fields")).alias("n_fields_mode"))
            .select("dataset_id", (F.col("n_fields_mode") - 1).alias("width")))


def parse_csv_lines(lines: DataFrame, datasets: DataFrame) -> DataFrame:
    """Parse and validate each distinct line; returns parsed columns, width and error."""
    fields = _csv_fields(lines)
    ds = datasets.select("dataset_id", "label_scheme", "class_threshold")
    number = "^" + NUMBER_PATTERN + "$"

    def as_number(f):
        return F.when(f.rlike(number), f.try_cast("double"))

    def finite(v):
        return v.isNotNull() & ~F.isnan(v) & (F.abs(v) < F.lit(float("inf")))

    parsed = (fields.join(infer_widths(fields), "dataset_id")
              .join(ds, "dataset_id", "left")
              .withColumn("nums", F.transform("fields", as_number)))
    label = F.col("nums").getItem(0)
    error = (F.when(F.col("n_fields") != F.col("width") + 1, F.lit("wrong_width"))
             .when(~F.forall("nums", finite), F.lit("bad_number"))
             .when(~F.coalesce(label_in_scheme(label, F.col("label_scheme")), F.lit(False)),
                   F.lit("bad_label")))
    ok = F.col("error").isNull()
    return (parsed.withColumn("error", error)
            .select("line_id", "dataset_id", "file_name", "line_no",
                    split_from_path(F.col("file_name")).alias("split"),
                    F.when(ok, label).alias("label"),
                    F.when(ok, F.slice("nums", 2, F.col("width"))).alias("features"),
                    "label_scheme", "class_threshold", "width", "error"))


def read_labeled_csv(lines: DataFrame, datasets: DataFrame) -> DataFrame:
    """One row per distinct data line: numeric label, dense vector and first error."""
    return parse_csv_lines(lines, datasets).select(
        "line_id", "dataset_id", "split", "label", "features", "error")


def csv_examples(parsed: DataFrame) -> DataFrame:
    """Error-free lines with labels mapped to -1/+1 by their dataset's scheme."""
    return (parsed.where(F.col("error").isNull())
            .withColumn("label", signed_label(F.col("label"), F.col("label_scheme"),
                                              F.coalesce(F.col("class_threshold"), F.lit(5.0))))
            .select(*EXAMPLE_COLUMNS))


def csv_quarantine(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("error").isNotNull()).select(
        "line_id", "dataset_id", "file_name", "line_no", "error")


def binarize_labels(lines: DataFrame, datasets: DataFrame, threshold: float | None = None) -> DataFrame:
    """Multiclass lines: +1 when the class is at least the threshold, else -1."""
    parsed = parse_csv_lines(lines, datasets).where(
        F.col("error").isNull() & (F.col("label_scheme") == MULTICLASS))
    thr = F.lit(float(threshold)) if threshold is not None else F.coalesce(F.col("class_threshold"), F.lit(5.0))
    return parsed.select("line_id", "dataset_id",
                         F.when(F.col("label") >= thr, 1.0).otherwise(-1.0).alias("label"),
                         "features")


def run_csv_ingest(lines: DataFrame, datasets: DataFrame, out_dir: str) -> DataFrame:
    """Write the example table by dataset and split and the quarantine; return the examples."""
    parsed = parse_csv_lines(lines, datasets)
    write_partitioned(csv_quarantine(parsed), f"{out_dir}/quarantine", "dataset_id")
    return write_partitioned(csv_examples(parsed), f"{out_dir}/examples", "dataset_id", "split").select(*EXAMPLE_COLUMNS)


# Jobs over a data folder --------------------------------------------------------------


def read_labeled_csv_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_labeled_csv(read_table(spark, data_dir, "csv_lines"), read_table(spark, data_dir, "datasets"))


def binarize_labels_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return binarize_labels(read_table(spark, data_dir, "csv_lines"), read_table(spark, data_dir, "datasets"))


def csv_ingest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    out_dir = new_work_dir(spark, "csv_ingest")
    return run_csv_ingest(read_table(spark, data_dir, "csv_lines"),
                          read_table(spark, data_dir, "datasets"), out_dir)
