"""Structured Streaming jobs: continuous ingest, scoring, evaluation and landing.

Each job reads a raw table as a file stream with its declared schema,
processes micro-batches, and keeps its progress in a checkpoint folder below
the given output folder, so a stopped job restarts where it left off.
Each micro-batch is written in a folder of its own, so that one replayed after
a failure replaces itself, and repeated rows are resolved over all batches:
no row is lost or counted twice, however late or in whatever order it arrives.
Runs use the available-now trigger: all data present at start is processed
in micro-batches and the query stops.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kernelframe.functions import arrow_passes as ap
from kernelframe.functions.columns import normalized_split
from kernelframe.operators import metrics
from kernelframe.operators.kernels import _width_ok
from kernelframe.operators.models import collect_model_params, model_bases
from kernelframe.operators.upsert import merge_batch, read_latest
from kernelframe.sources import libsvm as libsvm_source
from kernelframe.sources.tables import SCHEMAS, read_table, state_dir, write_partitioned

# Files a micro-batch takes at most, unless the caller sets another number.
FILES_PER_TRIGGER = 1000


def read_stream(spark: SparkSession, data_dir: str, name: str, files_per_trigger: int = FILES_PER_TRIGGER) -> DataFrame:
    """A raw table as a file stream with its declared schema.

    The table may be one file, several files that start with its name, or a
    folder of part files; new files join the stream.
    """
    return (spark.readStream.schema(SCHEMAS[name]).option("maxFilesPerTrigger", files_per_trigger)
            .parquet(f"{data_dir.rstrip('/')}/{name}*.parquet"))


def _run(writer, checkpoint: str) -> None:
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()


def run_libsvm_ingest_stream(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Parse each micro-batch of LIBSVM lines and upsert its good versions by line_id."""
    datasets = read_table(spark, data_dir, "datasets")
    table = f"{out_dir}/examples"

    def merge(batch: DataFrame, batch_id: int) -> None:
        parsed = libsvm_source.parse_libsvm_lines(batch, datasets).persist()
        try:
            merge_batch(libsvm_source.libsvm_examples(parsed, datasets), table, batch_id)
            (libsvm_source.libsvm_quarantine(parsed).write.mode("overwrite")
             .parquet(f"{out_dir}/quarantine/batch_id={batch_id}"))
        finally:
            parsed.unpersist()

    _run(read_stream(spark, data_dir, "libsvm_lines").writeStream.foreachBatch(merge), f"{out_dir}/checkpoint")
    parsed = libsvm_source.parse_libsvm_lines(read_table(spark, data_dir, "libsvm_lines"), datasets)
    schema = libsvm_source.libsvm_examples(parsed, datasets).schema
    return read_latest(spark, table, schema, ["line_id"], "loaded_at")


def stream_libsvm_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Continuous LIBSVM ingest; the final table equals a batch ingest of everything seen."""
    return run_libsvm_ingest_stream(spark, data_dir, state_dir(spark, data_dir, "stream_libsvm_ingest", "libsvm_lines", ("datasets",)))


def run_kernel_scoring_stream(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Score each micro-batch's good line versions with the IRWLS models of their dataset.

    Models are read once when the stream starts; the sink keeps, per (model,
    line), the score of the latest-loaded good version.
    """
    datasets = read_table(spark, data_dir, "datasets")
    models = read_table(spark, data_dir, "models").where(F.col("model_kind") == "irwls")
    widths = {int(r["dataset_id"]): int(r["n_features"])
              for r in datasets.where(F.col("n_features").isNotNull()).collect()}
    params = _width_ok(collect_model_params(model_bases(models, read_table(spark, data_dir, "model_centers")),
                                            "kernel"), widths)
    bc = ap.broadcast_params(spark, params)
    catalogue = models.where(F.col("model_id").isin(list(params) or [-1])).select("model_id", "dataset_id")
    table = f"{out_dir}/scores"

    def score(batch: DataFrame, batch_id: int) -> None:
        parsed = libsvm_source.parse_libsvm_lines(batch, datasets)
        good = libsvm_source.latest_good_versions(parsed)
        good = libsvm_source.libsvm_examples(good.withColumn("error", F.lit(None).cast("string")), datasets)
        dense = libsvm_source.densify(good, datasets)
        pairs = dense.join(catalogue, "dataset_id").select(
            F.col("model_id").alias("gid"), "model_id", "line_id", "split", "label", "loaded_at",
            F.col("features").alias("x"))
        scored = ap.row_pass(pairs, bc, ["model_id", "line_id", "split", "label", "loaded_at"],
                             [("score", T.DoubleType())])
        merge_batch(scored, table, batch_id)

    _run(read_stream(spark, data_dir, "libsvm_lines").writeStream.foreachBatch(score), f"{out_dir}/checkpoint")
    schema = spark.createDataFrame(
        [], "model_id long, line_id long, split string, label double, loaded_at timestamp, score double").schema
    return read_latest(spark, table, schema, ["model_id", "line_id"], "loaded_at").drop("loaded_at")


def stream_kernel_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Continuous scoring of arriving LIBSVM examples with the saved IRWLS models."""
    return run_kernel_scoring_stream(spark, data_dir, state_dir(spark, data_dir, "stream_kernel_scoring", "libsvm_lines", ("datasets", "models", "model_centers")))


def _landed_scores(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Land the scored-row stream and return one row per scoring event landed so far."""
    table = f"{out_dir}/landed"

    def land(batch: DataFrame, batch_id: int) -> None:
        merge_batch(batch.dropDuplicates(["score_id"]), table, batch_id)

    _run(read_stream(spark, data_dir, "scored_rows").writeStream.foreachBatch(land), f"{out_dir}/checkpoint")
    return read_latest(spark, table, SCHEMAS["scored_rows"], ["score_id"], "received_at")


def run_windowed_evaluation_stream(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Daily AUC and accuracy per model and split over the scored-row stream.

    The report is computed from all rows landed, so it is exact whatever the
    batch boundaries.  A row is late when it arrives 24 hours or more after
    the end of its scored_at day.
    """
    models = read_table(spark, data_dir, "models")
    clean = metrics.clean_scored_rows(_landed_scores(spark, data_dir, out_dir), models)
    window_start = F.date_trunc("day", F.col("scored_at"))
    late = F.col("received_at") >= window_start + F.expr("INTERVAL 2 DAYS")
    keys = ["model_id", "split", "window_start"]
    counts = (clean.withColumn("window_start", window_start).withColumn("late", late)
              .groupBy(*keys, "score")
              .agg(F.count_if(~F.col("late") & F.col("positive")).alias("p"),
                   F.count_if(~F.col("late") & ~F.col("positive")).alias("n"),
                   F.count_if(~F.col("late") & F.col("positive") & (F.col("score") > F.col("threshold"))).alias("tp"),
                   F.count_if(~F.col("late") & ~F.col("positive") & (F.col("score") < F.col("threshold"))).alias("tn"),
                   F.count_if(F.col("late")).alias("late")))
    counts.write.mode("overwrite").parquet(f"{out_dir}/counts")
    counts = spark.read.schema(counts.schema).parquet(f"{out_dir}/counts")
    totals = counts.groupBy(*keys).agg(F.sum("tp").alias("tp"), F.sum("tn").alias("tn"),
                                       F.sum("late").alias("n_late"))
    auc = metrics.auc_from_counts(counts.where((F.col("p") + F.col("n")) > 0).select(*keys, "score", "p", "n"), keys)
    report = totals.join(auc, keys, "left").select(
        *keys,
        (F.coalesce("n_pos", F.lit(0)) + F.coalesce("n_neg", F.lit(0))).alias("n_rows"),
        F.coalesce("n_pos", F.lit(0)).alias("n_pos"), F.coalesce("n_neg", F.lit(0)).alias("n_neg"), "auc",
        "tp", "tn", F.col("n_late").cast("long").alias("n_late"))
    report = report.withColumn("accuracy", F.when(F.col("n_rows") > 0,
                                                  (F.col("tp") + F.col("tn")) / F.col("n_rows")))
    report.select(*keys, "n_rows", "n_pos", "n_neg", "auc", "accuracy", "n_late").write.mode("overwrite").parquet(f"{out_dir}/report")
    return spark.read.parquet(f"{out_dir}/report")


def stream_windowed_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily windowed evaluation of the scored-row stream with a one-day allowance for late rows."""
    return run_windowed_evaluation_stream(spark, data_dir, state_dir(spark, data_dir, "stream_windowed_evaluation", "scored_rows", ("models",)))


SCORED_COLUMNS = ["score_id", "model_id", "split", "label", "score", "scored_at", "received_at"]


def run_scored_rows_sink(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Land the scored-row stream: clean rows by scored_at day, bad rows once in quarantine.

    Both tables are written from all rows landed so far, so they are the same
    after any stop and restart.
    """
    models = read_table(spark, data_dir, "models").select("model_id", "label_scheme")
    label, score = F.col("label"), F.col("score")
    in_scheme = (F.when(F.col("label_scheme") == "signed", label.isin(-1.0, 1.0))
                 .when(F.col("label_scheme") == "zero_one", label.isin(0.0, 1.0))
                 .otherwise(F.lit(False)))
    reason = (F.when(label.isNull(), F.lit("null_label"))
              .when(score.isNull() | F.isnan(score), F.lit("bad_score"))
              .when(~in_scheme, F.lit("bad_label"))
              .when(~F.col("split").isin("train", "val", "test"), F.lit("bad_split")))
    checked = (_landed_scores(spark, data_dir, out_dir)
               .withColumn("split", normalized_split(F.col("split")))
               .join(models, "model_id", "left")
               .withColumn("reason", reason)
               .withColumn("scored_day", F.to_date("scored_at")))
    clean = checked.where(F.col("reason").isNull()).select(*SCORED_COLUMNS, "scored_day")
    bad = checked.where(F.col("reason").isNotNull()).select(*SCORED_COLUMNS, "reason")
    bad.write.mode("overwrite").parquet(f"{out_dir}/quarantine")
    return write_partitioned(clean, f"{out_dir}/clean", "scored_day").select(*SCORED_COLUMNS)


def stream_scored_rows_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the scored-row stream into a clean table and a quarantine."""
    return run_scored_rows_sink(spark, data_dir, state_dir(spark, data_dir, "stream_scored_rows_sink", "scored_rows", ("models",)))
