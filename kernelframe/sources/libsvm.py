"""LIBSVM text lines: parsing, validation, dense vectors and the ingest jobs.

A LIBSVM line is ``label index:value index:value ...`` with 1-based,
strictly ascending indices; absent entries are 0.  Lines arrive in a table
with one text line per row, possibly re-delivered (same ``line_id``, later
``loaded_at``) and with exact repeated rows.  Parsing is one pass of built-in
expressions over lines spread by ``line_id``; removing copies and choosing the
latest good version of a line both work on that spread, without another shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kernelframe.config import new_work_dir, shuffle_partitions
from kernelframe.functions.columns import (
    NUMBER_OR_SPECIAL_PATTERN,
    NUMBER_PATTERN,
    ZERO_ONE,
    label_in_scheme,
    split_from_path,
)
from kernelframe.functions.vectors import densify_udf
from kernelframe.sources.tables import read_table, write_partitioned

# One index:value token; atomic groups keep a failed match from backtracking
# into earlier tokens, so validating a line costs time linear in its length.
ENTRY_PATTERN = r"(?>[+-]?[0-9]+:" + NUMBER_OR_SPECIAL_PATTERN + r")"
# The possessive repetition runs in a loop; a plain one nests a call per entry
# and overflows the stack on lines of a few thousand entries.
ENTRIES_PATTERN = r"^(?:" + ENTRY_PATTERN + r"(?:[ \t]+" + ENTRY_PATTERN + r")*+)?$"

EXAMPLE_COLUMNS = ["line_id", "dataset_id", "split", "line_no", "label", "indices",
                   "entry_values", "loaded_at"]


def clean_line(text: Column) -> Column:
    """Drop a ``#`` comment and surrounding spaces, tabs and carriage returns."""
    no_comment = F.regexp_replace(text, r"(?s)#.*$", "")
    return F.regexp_replace(no_comment, r"^[ \t\r]+|[ \t\r]+$", "")


def parse_libsvm_lines(lines: DataFrame, datasets: DataFrame) -> DataFrame:
    """Parse and validate every distinct (line_id, loaded_at) version of a line.

    Returns line_id, loaded_at, dataset_id, file_name, line_no, split, label,
    indices, entry_values and error.  Error rows have null label and entries.
    """
    ds = datasets.select("dataset_id", "n_features", "label_scheme")
    # Parsing is CPU-bound: the shuffle keeps the session's full parallelism (an
    # explicit count is not coalesced away).  Being by line_id alone, it serves
    # the de-duplication and every later choice among a line's versions.
    base = (lines.select("line_id", "loaded_at", "dataset_id", "file_name", "line_no", "text")
            .repartition(shuffle_partitions(lines.sparkSession), "line_id")
            .dropDuplicates(["line_id", "loaded_at"])
            .withColumn("clean", clean_line(F.col("text")))
            .where(F.col("clean") != "")
            .join(ds, "dataset_id", "left")
            .withColumn("tokens", F.split("clean", r"[ \t]+")))

    label_tok = F.col("tokens").getItem(0)
    label_val = label_tok.try_cast("double")
    label_ok = label_tok.rlike("^" + NUMBER_PATTERN + "$") & label_in_scheme(label_val, F.col("label_scheme"))
    rest = F.regexp_replace(F.col("clean"), r"^[^ \t]+[ \t]*", "")

    # Indices and values come from whole-line extracts; they are only used when
    # every token has the index:value form.  A value that passed the pattern
    # but does not cast is a signed nan.
    parsed = (base
              .withColumn("rest", rest)
              .withColumn("label_val", label_val)
              .withColumn("label_ok", F.coalesce(label_ok, F.lit(False)))
              .withColumn("tokens_ok", F.col("rest").rlike(ENTRIES_PATTERN))
              .withColumn("idx", F.transform(
                  F.regexp_extract_all(F.col("rest"), F.lit(r"(?:^|[ \t])([+-]?[0-9]+):"), F.lit(1)),
                  lambda e: F.coalesce(e.try_cast("bigint"), F.lit(2 ** 62))))
              .withColumn("vals", F.transform(
                  F.regexp_extract_all(F.col("rest"), F.lit(r":([^ \t]+)"), F.lit(1)),
                  lambda e: F.coalesce(e.try_cast("double"), F.lit(float("nan"))))))

    width = F.coalesce(F.col("n_features").cast("bigint"), F.lit(2 ** 62))

    # Each entry carries its predecessor's index, so that the check of one entry
    # never refers to the whole line, which would be parsed again for each.
    before = F.concat(F.array(F.lit(None).cast("bigint")), F.col("idx"))
    entries = F.arrays_zip(F.col("idx").alias("cur"), before.alias("prev"), F.col("vals").alias("val"))

    def entry_error(entry: Column) -> Column:
        cur, prev, val = entry["cur"], entry["prev"], entry["val"]
        return (F.when(cur < 1, F.lit("index_zero"))
                .when(cur <= prev, F.lit("not_ascending"))
                .when(cur > width, F.lit("above_width"))
                .when(F.isnan(val) | (F.abs(val) == F.lit(float("inf"))), F.lit("non_finite")))

    first_entry_error = F.try_element_at(
        F.filter(F.transform(entries, entry_error), lambda e: e.isNotNull()), F.lit(1))
    error = (F.when(~F.col("label_ok"), F.lit("bad_label"))
             .when(~F.col("tokens_ok"), F.lit("bad_token"))
             .otherwise(first_entry_error))

    ok = F.col("error").isNull()
    return (parsed
            .withColumn("error", error)
            .select(
                "line_id", "loaded_at", "dataset_id", "file_name", "line_no",
                split_from_path(F.col("file_name")).alias("split"),
                F.when(ok, F.col("label_val")).alias("label"),
                F.when(ok, F.transform("idx", lambda v: v.cast("int"))).alias("indices"),
                F.when(ok, F.col("vals")).alias("entry_values"),
                "error"))


def read_libsvm(lines: DataFrame, datasets: DataFrame) -> DataFrame:
    """One row per distinct line version: label, sparse entries and first error."""
    return parse_libsvm_lines(lines, datasets).select(
        "line_id", "loaded_at", "dataset_id", "split", "label", "indices", "entry_values", "error")


def latest_good_versions(parsed: DataFrame, *within: str) -> DataFrame:
    """For each line_id, its latest-loaded error-free version; one for each value of the columns ``within``.

    A ``max_by`` aggregation: parsed lines are spread by line_id already, and
    stored ones are combined inside each task before they are shuffled.
    """
    keys = ["line_id", *within]
    cols = [c for c in parsed.columns if c not in keys]
    return (parsed.where(F.col("error").isNull())
            .groupBy(*keys)
            .agg(F.max_by(F.struct(*cols), F.col("loaded_at")).alias("v"))
            .select(*keys, "v.*"))


def libsvm_examples(parsed: DataFrame, datasets: DataFrame) -> DataFrame:
    """Typed example table: latest good version per line, labels mapped to -1/+1."""
    return signed_examples(latest_good_versions(parsed), datasets)


def signed_examples(latest: DataFrame, datasets: DataFrame) -> DataFrame:
    """Example table of lines that are already the latest good versions."""
    ds = datasets.select("dataset_id", "label_scheme")
    return (latest
            .join(ds, "dataset_id", "left")
            .withColumn("label", F.when((F.col("label_scheme") == ZERO_ONE) & (F.col("label") == 0.0),
                                        F.lit(-1.0)).otherwise(F.col("label")))
            .select(*EXAMPLE_COLUMNS))


def libsvm_quarantine(parsed: DataFrame) -> DataFrame:
    """Every line version with an error, once per (line_id, loaded_at)."""
    return parsed.where(F.col("error").isNotNull()).select(
        "line_id", "loaded_at", "dataset_id", "file_name", "line_no", "error")


def densify(examples: DataFrame, datasets: DataFrame) -> DataFrame:
    """Dense feature vectors of each dataset's declared width from sparse entries."""
    ds = datasets.select("dataset_id", "n_features")
    return (examples.join(ds, "dataset_id", "left")
            .withColumn("features", densify_udf(F.col("indices"), F.col("entry_values"),
                                                F.col("n_features")))
            .drop("n_features"))


def densify_features(lines: DataFrame, datasets: DataFrame) -> DataFrame:
    """Latest error-free version of each line as a dense vector, label as parsed."""
    latest = latest_good_versions(parse_libsvm_lines(lines, datasets))
    return densify(latest, datasets).select("line_id", "dataset_id", "split", "label", "features")


def label_encoding_check(lines: DataFrame, datasets: DataFrame) -> DataFrame:
    """Decide each LIBSVM dataset's label encoding from all of its train lines."""
    first = F.split(clean_line(F.col("text")), r"[ \t]+").getItem(0)
    labels = (lines.where(split_from_path(F.col("file_name")) == "train")
              .select("dataset_id", first.alias("tok"))
              .where((F.col("tok") != "") & F.col("tok").rlike("^" + NUMBER_PATTERN + "$"))
              .select("dataset_id", F.col("tok").try_cast("double").alias("v"))
              .groupBy("dataset_id")
              .agg(F.array_sort(F.collect_set("v")).alias("label_values")))
    libsvm_sets = datasets.where(F.col("file_format") == "libsvm").select("dataset_id", "label_scheme")
    vals = F.coalesce(F.col("label_values"), F.array().cast("array<double>"))
    encoding = (F.when((F.size(vals) > 0) & F.forall(vals, lambda v: v.isin(0.0, 1.0))
                       & F.array_contains(vals, 0.0), F.lit("zero_one"))
                .when((F.size(vals) > 0) & F.forall(vals, lambda v: v.isin(-1.0, 1.0)), F.lit("signed"))
                .otherwise(F.lit("invalid")))
    return (libsvm_sets.join(labels, "dataset_id", "left")
            .select("dataset_id", vals.alias("label_values"), encoding.alias("encoding"), "label_scheme")
            .withColumn("matches", F.col("encoding") == F.col("label_scheme"))
            .drop("label_scheme"))


def run_libsvm_ingest(lines: DataFrame, datasets: DataFrame, out_dir: str) -> DataFrame:
    """Parse, validate, keep each line's latest good version and quarantine bad versions.

    Writes ``examples`` and ``quarantine`` below ``out_dir`` and returns the
    written example table, so later steps start from the files, not from
    the parsing lineage.  Lines are parsed once, into a table that both read
    and that says which version of a line counts; a re-run over the same input
    produces the same tables.
    """
    good_and_new = Window.partitionBy("line_id").orderBy(F.col("error").isNotNull(), F.desc_nulls_last("loaded_at"))
    parsed = parse_libsvm_lines(lines, datasets).withColumn(
        "is_latest", F.col("error").isNull() & (F.row_number().over(good_and_new) == 1))
    parsed.write.mode("overwrite").parquet(f"{out_dir}/parsed")
    parsed = lines.sparkSession.read.schema(parsed.schema).parquet(f"{out_dir}/parsed")
    write_partitioned(libsvm_quarantine(parsed), f"{out_dir}/quarantine", "dataset_id")
    latest = parsed.where("is_latest").drop("is_latest")
    return write_partitioned(signed_examples(latest, datasets), f"{out_dir}/examples", "dataset_id", "split")


# Jobs over a data folder --------------------------------------------------------------


def read_libsvm_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_libsvm(read_table(spark, data_dir, "libsvm_lines"), read_table(spark, data_dir, "datasets"))


def densify_features_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return densify_features(read_table(spark, data_dir, "libsvm_lines"),
                            read_table(spark, data_dir, "datasets"))


def label_encoding_check_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return label_encoding_check(read_table(spark, data_dir, "libsvm_lines"),
                                read_table(spark, data_dir, "datasets"))


def libsvm_ingest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest every LIBSVM line of a data folder into a fresh output folder."""
    out_dir = new_work_dir(spark, "libsvm_ingest")
    return run_libsvm_ingest(read_table(spark, data_dir, "libsvm_lines"),
                             read_table(spark, data_dir, "datasets"), out_dir)
