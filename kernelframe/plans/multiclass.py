"""One-vs-rest kernel SVMs for datasets with ten classes."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kernelframe.config import new_work_dir
from kernelframe.functions import arrow_passes as ap
from kernelframe.operators import metrics
from kernelframe.plans.catalog import dataset_params
from kernelframe.plans.grouped import grouped_frame, persisted
from kernelframe.plans.irwls import IrwlsGroup, fit_irwls
from kernelframe.plans.kernel_svm import materialize
from kernelframe.plans.kmeans import fit_kmeans
from kernelframe.sources.csv import MULTICLASS, read_labeled_csv
from kernelframe.sources.tables import read_table

CLASSES = range(10)
KEYS = ["dataset_id", "split", "class_label"]


def fit_one_vs_rest(train: DataFrame, sets: dict[int, dict], seed: int = 0) -> dict[int, dict[int, IrwlsGroup]]:
    """Per dataset and class found in it: weights on a basis that the dataset's classes share.

    All classes of all datasets share each pass over the rows.
    """
    with persisted(train) as rows:
        bases = fit_kmeans(rows, {g: int(s["n_centers"]) for g, s in sets.items()}, seed=seed)
        found = [(int(r["gid"]), int(r["y"])) for r in rows.select("gid", "y").distinct().orderBy("gid", "y").collect()]
        fits = {n: IrwlsGroup(bases[g].centers, 1.0 / float(sets[g]["sigma"]) ** 2, float(sets[g]["c_param"]),
                              rows=g, target=float(label))
                for n, (g, label) in enumerate(found)}
        fit_irwls(rows, fits)
    models: dict[int, dict[int, IrwlsGroup]] = {}
    for n, (g, label) in enumerate(found):
        models.setdefault(g, {})[label] = fits[n]
    return models


def class_scores(rows: DataFrame, models: dict[int, dict[int, IrwlsGroup]]) -> DataFrame:
    """Adds ``scores``, one per class, and ``predicted``: the best one, ties to the lower class.

    A class that had no train rows scores minus infinity.
    """
    params = {}
    for g, fits in models.items():
        any_fit = next(iter(fits.values()))
        weights = np.zeros((any_fit.centers.shape[0], len(CLASSES)))
        start = np.full(len(CLASSES), -np.inf)
        for label, fit in fits.items():
            weights[:, label], start[label] = fit.beta, 0.0
        params[g] = {"centers": any_fit.centers, "gamma": any_fit.gamma, "weights": weights, "intercept": start,
                     "n_out": len(CLASSES)}
    bc = ap.broadcast_params(rows.sparkSession, params)
    names = [f"score_{c}" for c in CLASSES]
    grouped = rows.where(F.col("dataset_id").isin(list(models))).select(
        F.col("dataset_id").alias("gid"), "dataset_id", "split", "label", F.col("features").alias("x"))
    scored = ap.row_pass(grouped, bc, ["dataset_id", "split", "label"], [(n, T.DoubleType()) for n in names])
    return (scored.select("dataset_id", "split", "label", F.array(*names).alias("scores"))
            .withColumn("predicted", F.array_position("scores", F.array_max("scores")).cast("int") - 1))


def class_report(scored: DataFrame, models: dict[int, dict[int, IrwlsGroup]]) -> DataFrame:
    """Per dataset, split and class: rows, predictions, correct ones and the AUC against all others."""
    spark = scored.sparkSession
    cells = spark.createDataFrame([(g, split, c, c in fits) for g, fits in models.items()
                                   for split in ("train", "test") for c in CLASSES],
                                  "dataset_id long, split string, class_label int, trained boolean")
    long = scored.select("dataset_id", "split", "label", "predicted", F.posexplode("scores").alias("class_label", "score"))
    long = long.withColumn("positive", F.col("label") == F.col("class_label"))
    chosen = F.col("predicted") == F.col("class_label")
    counts = long.groupBy(*KEYS).agg(F.count_if("positive").alias("n_rows"), F.count_if(chosen).alias("n_predicted"),
                                     F.count_if(F.col("positive") & chosen).alias("n_correct"))
    auc = metrics.roc_auc(long, KEYS).select(*KEYS, "auc")
    zero = lambda name: F.coalesce(name, F.lit(0)).cast("long").alias(name)
    return cells.join(counts, KEYS, "left").join(auc, KEYS, "left").select(
        *KEYS, zero("n_rows"), zero("n_predicted"), zero("n_correct"), F.when(F.col("trained"), F.col("auc")).alias("auc"))


def one_vs_rest_svm_job(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Tell the ten classes of every multiclass dataset apart with one kernel SVM per class.

    Writes the shared basis, the weights per class and the report.
    """
    out_dir = new_work_dir(spark, "one_vs_rest")
    datasets = read_table(spark, data_dir, "datasets").where(F.col("label_scheme") == MULTICLASS)
    lines = read_table(spark, data_dir, "csv_lines").join(F.broadcast(datasets.select("dataset_id")), "dataset_id", "left_semi")
    rows = materialize(read_labeled_csv(lines, datasets).where(F.col("error").isNull()), f"{out_dir}/rows")
    models = fit_one_vs_rest(grouped_frame(rows.where(F.col("split") == "train"), "dataset_id"), dataset_params(datasets), seed)
    spark.createDataFrame(
        [(g, b, center.tolist()) for g, fits in models.items() for b, center in enumerate(next(iter(fits.values())).centers)],
        "dataset_id long, basis_id int, center array<double>").write.parquet(f"{out_dir}/basis")
    spark.createDataFrame(
        [(g, label, fit.gamma, fit.beta.tolist()) for g, fits in models.items() for label, fit in fits.items()],
        "dataset_id long, class_label int, gamma double, weights array<double>").write.parquet(f"{out_dir}/weights")
    scored = materialize(class_scores(rows, models), f"{out_dir}/scores")
    return materialize(class_report(scored, models), f"{out_dir}/report")
