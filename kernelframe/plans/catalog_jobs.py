"""Catalogue jobs: model validation, batch scoring, daily upserts and phase timings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kernelframe.config import new_work_dir, path_exists
from kernelframe.operators.models import distinct_centers
from kernelframe.operators.scoring import score_examples
from kernelframe.operators.upsert import merge_days, read_latest
from kernelframe.sources import csv as csv_source
from kernelframe.sources import libsvm as libsvm_source
from kernelframe.sources.tables import read_table, state_dir, write_partitioned

KERNEL_KINDS = ("irwls", "kernel_sgd", "hybrid_sgd")
NEEDS_LINEAR = ("hybrid_sgd", "linear_svm", "logistic")


def _widths(spark: SparkSession, data_dir: str) -> DataFrame:
    """dataset_id and vector width: declared, or inferred from comma-separated lines."""
    ds = read_table(spark, data_dir, "datasets")
    csv_w = csv_source.infer_widths(csv_source._csv_fields(read_table(spark, data_dir, "csv_lines")))
    return (ds.select("dataset_id", "n_features").join(csv_w, "dataset_id", "left")
            .select("dataset_id", F.coalesce("n_features", "width").alias("width")))


def validate_models(spark: SparkSession, data_dir: str, model_dir: str | None = None) -> DataFrame:
    """One row per (model, problem) found in the saved models and their bases, by default those of ``data_dir``."""
    model_dir = model_dir or data_dir
    models = read_table(spark, model_dir, "models").join(_widths(spark, data_dir), "dataset_id", "left")
    centers = distinct_centers(read_table(spark, model_dir, "model_centers"))
    per_model = (centers.join(models.select("model_id", "width"), "model_id", "left")
                 .groupBy("model_id")
                 .agg(F.count(F.lit(1)).alias("n_rows"),
                      F.collect_set("basis_id").alias("ids"),
                      F.count_if(F.col("width").isNotNull() & (F.size("center") != F.col("width"))).alias("bad_width"),
                      F.sum(F.size(F.filter("center", lambda v: F.isnan(v) | (F.abs(v) == F.lit(float("inf"))))))
                      .alias("bad_entries"),
                      F.count_if(F.isnan("weight") | (F.abs("weight") == F.lit(float("inf")))).alias("bad_weights")))
    m = models.join(per_model, "model_id", "left")
    expected = F.sequence(F.lit(0), F.greatest(F.col("n_centers") - 1, F.lit(0)))
    expected = F.when(F.col("n_centers") > 0, expected).otherwise(F.array().cast("array<int>"))
    ids = F.coalesce(F.col("ids"), F.array().cast("array<int>"))
    id_mismatch = F.size(F.array_except(ids, expected)) + F.size(F.array_except(expected, ids))
    n_rows = F.coalesce(F.col("n_rows"), F.lit(0))
    lin = F.col("linear_weights")
    lin_bad = F.when(lin.isNotNull(), F.size(F.filter(lin, lambda v: F.isnan(v) | (F.abs(v) == F.lit(float("inf"))))))
    icpt_bad = F.when(F.isnan("intercept") | (F.abs("intercept") == F.lit(float("inf"))), 1).otherwise(0)
    non_finite = (F.coalesce(F.col("bad_entries"), F.lit(0)) + F.coalesce(F.col("bad_weights"), F.lit(0))
                  + F.coalesce(lin_bad, F.lit(0)) + icpt_bad)
    kernel = F.col("model_kind").isin(*KERNEL_KINDS)
    checks = [
        ("missing_gamma", kernel & F.col("gamma").isNull(), F.lit(1)),
        ("center_count", F.col("n_centers").isNotNull() & (n_rows != F.col("n_centers")), n_rows),
        ("basis_ids", F.col("n_centers").isNotNull() & (id_mismatch > 0), id_mismatch),
        ("center_width", F.coalesce(F.col("bad_width"), F.lit(0)) > 0, F.col("bad_width")),
        ("linear_width", lin.isNotNull() & F.col("width").isNotNull() & (F.size(lin) != F.col("width")), F.lit(1)),
        ("non_finite", non_finite > 0, non_finite),
        ("missing_linear", F.col("model_kind").isin(*NEEDS_LINEAR) & lin.isNull(), F.lit(1)),
    ]
    found = F.filter(F.array(*[F.when(cond, F.struct(F.lit(name).alias("problem"), det.cast("long").alias("detail")))
                               for name, cond, det in checks]), lambda s: s.isNotNull())
    return m.select("model_id", F.explode(found).alias("p")).select("model_id", "p.problem", "p.detail")


def batch_scoring_job(spark: SparkSession, data_dir: str, model_dir: str | None = None) -> DataFrame:
    """Score every ingested LIBSVM example with every saved model of its dataset; write by model.

    Models come from ``model_dir``, by default from ``data_dir``.
    """
    model_dir = model_dir or data_dir
    out_dir = new_work_dir(spark, "batch_scoring")
    datasets = read_table(spark, data_dir, "datasets")
    lines = read_table(spark, data_dir, "libsvm_lines")
    examples = libsvm_source.run_libsvm_ingest(lines, datasets, f"{out_dir}/ingest")
    dense = libsvm_source.densify(examples, datasets).select(
        "dataset_id", F.col("line_id").alias("example_id"), "split", "label", "features")
    widths = {int(r["dataset_id"]): int(r["n_features"])
              for r in datasets.where(F.col("n_features").isNotNull()).collect()}
    scored = score_examples(dense, read_table(spark, model_dir, "models"),
                            read_table(spark, model_dir, "model_centers"), "all", widths)
    scored = scored.select("model_id", F.col("example_id").alias("line_id"), "split", "label", "score")
    return write_partitioned(scored, f"{out_dir}/scores", "model_id")


# Lines of the days that are parsed and merged in one pass.
LINES_TOGETHER = 20_000_000


def apply_daily_batches(lines: DataFrame, datasets: DataFrame, out_dir: str) -> DataFrame:
    """Merge each UTC day of loaded lines into the example table at ``out_dir``.

    The days not yet in the applied-batch log are taken in order, many at a
    time where they are small, so that a long backlog costs a few passes and
    not one for each day.  Their lines are parsed, each day's good versions
    are upserted by line_id (latest loaded_at wins, and a merge writes the
    days' own rows only), error versions go to the day's quarantine folder,
    and the days are appended to the log with a digest of their lines.  A rerun
    skips days whose lines haven't changed since; a day that was interrupted,
    or got more lines, is applied again and replaces itself, so no line is lost
    or counted twice.  Because the latest version wins, the final table does not
    depend on the order of the days.
    """
    spark = lines.sparkSession
    table = f"{out_dir}/examples"
    log = f"{out_dir}/applied_batches"
    day = F.to_date(F.col("loaded_at"))
    digest = F.sum(F.xxhash64("line_id", "loaded_at", "dataset_id", "text").cast("decimal(38,0)")).cast("string")
    days = sorted(tuple(r) for r in lines.where(F.col("loaded_at").isNotNull()).groupBy(day).agg(
        digest, F.count(F.lit(1))).collect())
    done = set()
    if path_exists(spark, log):
        done = {tuple(r) for r in spark.read.schema("day date, lines string").parquet(log).collect()}
    passes: list[list[tuple]] = []
    n_lines = 0
    for d, content, n in days:
        if (d, content) in done:
            continue
        if not passes or n_lines + n > LINES_TOGETHER:
            passes.append([])
            n_lines = 0
        passes[-1].append((d, content))
        n_lines += n
    for batches in passes:
        taken = [d for d, _ in batches]
        within = (F.col("loaded_at") >= F.lit(taken[0]).cast("timestamp")) & (
            F.col("loaded_at") < F.lit(taken[-1]).cast("timestamp") + F.expr("INTERVAL 1 DAY"))
        parsed = libsvm_source.parse_libsvm_lines(lines.where(within & day.isin(taken)), datasets).withColumn(
            "day", day).persist()
        latest = libsvm_source.latest_good_versions(parsed, "day")
        merge_days(libsvm_source.signed_examples(latest, datasets).withColumn("batch", day), table, "batch")
        merge_days(libsvm_source.libsvm_quarantine(parsed).withColumn("day", day), f"{out_dir}/quarantine", "day")
        spark.createDataFrame(batches, "day date, lines string").write.mode("append").parquet(log)
        parsed.unpersist()
    schema = libsvm_source.libsvm_examples(libsvm_source.parse_libsvm_lines(lines, datasets), datasets).schema
    return read_latest(spark, table, schema, ["line_id"], "loaded_at")


def example_upsert_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply every day's LIBSVM lines as an upsert batch into the folder's example table.

    Started again over the same folder, it applies only days that are new or
    were not finished.
    """
    return apply_daily_batches(read_table(spark, data_dir, "libsvm_lines"), read_table(spark, data_dir, "datasets"),
                               state_dir(spark, data_dir, "example_upsert", "libsvm_lines", ("datasets",)))


def phase_timing_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seconds of basis selection, fitting and scoring of the flagship LIBSVM job and both baselines."""
    from kernelframe.plans import fold_jobs, kernel_svm_jobs
    from kernelframe.plans.timing import TIMING_SCHEMA

    rows = []
    for job in (kernel_svm_jobs.kernel_svm_irwls_job, fold_jobs.linear_svm_baseline_job,
                fold_jobs.logistic_baseline_job):
        timings = []
        job(spark, data_dir, timings_out=timings)
        rows.extend(timings)
    return spark.createDataFrame(rows, TIMING_SCHEMA)
