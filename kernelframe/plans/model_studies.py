"""Studies of saved models on their datasets' test rows: do two models differ, and what does a model rely on?"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kernelframe.config import new_work_dir, shuffle_partitions
from kernelframe.functions import arrow_passes as ap
from kernelframe.functions import kernel_math as km
from kernelframe.functions.arrow_passes import decision_values
from kernelframe.functions.columns import uniform
from kernelframe.operators.metrics import cumulative_from_counts
from kernelframe.operators.models import collect_model_params, model_bases
from kernelframe.operators.scoring import score_examples
from kernelframe.plans.catalog_jobs import validate_models
from kernelframe.sources.examples import examples_for
from kernelframe.sources.tables import read_table, write_partitioned

# Models with these problems can still be scored: they only lack some basis rows.
SCORABLE_PROBLEMS = ("center_count", "basis_ids")
# Test rows whose values are shuffled, and whose scores are compared, in one task.
BLOCK_ROWS = 4000


def _save(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@dataclass
class StudyInputs:
    models: DataFrame
    centers: DataFrame
    test: DataFrame


def study_inputs(spark: SparkSession, data_dir: str, out_dir: str) -> StudyInputs:
    """Models that can be scored and the test rows of their datasets.

    The other models are written to ``left_out`` with their problems.
    """
    models = read_table(spark, data_dir, "models")
    bad_gamma = models.where(F.isnan("gamma") | (F.abs("gamma") == F.lit(float("inf")))).select(
        "model_id", F.lit("gamma").alias("problem"), F.lit(1).cast("long").alias("detail"))
    problems = validate_models(spark, data_dir).where(~F.col("problem").isin(*SCORABLE_PROBLEMS))
    left_out = _save(problems.unionByName(bad_gamma), f"{out_dir}/left_out")
    models = _save(models.join(left_out, "model_id", "left_anti"), f"{out_dir}/models")
    examples = examples_for(spark, data_dir, models.select("dataset_id").distinct())
    return StudyInputs(models, read_table(spark, data_dir, "model_centers"),
                       _save(examples.where(F.col("split") == "test"), f"{out_dir}/test"))


def score_vectors(test: DataFrame, models: DataFrame, centers: DataFrame) -> DataFrame:
    """Score of each distinct test vector, with the positives ``p`` and negatives ``n`` that have it.

    Scoring a vector once makes equal rows tie exactly, wherever they are stored.
    """
    vectors = test.groupBy("dataset_id", "features").agg(
        F.min("example_id").alias("example_id"), F.count_if(F.col("label") > 0).alias("p"),
        F.count_if(F.col("label") < 0).alias("n"))
    vectors = vectors.withColumn("split", F.lit("test")).withColumn("label", F.lit(0.0))
    scored = score_examples(vectors, models, centers).select("model_id", "example_id", "score")
    return scored.join(models.select("model_id", "dataset_id"), "model_id").join(
        vectors.select("dataset_id", "example_id", "p", "n"), ["dataset_id", "example_id"])


def model_aucs(ranks: DataFrame) -> DataFrame:
    """(model_id, auc) from counts above each score; null if a class is empty."""
    won = F.sum(F.col("n") * (F.col("p_above") + F.col("p") / 2.0))
    pairs = F.first("n_pos").cast("double") * F.first("n_neg")
    return ranks.groupBy("model_id").agg((won / F.nullif(pairs, F.lit(0.0))).alias("auc"))


def score_ranks(scored: DataFrame) -> DataFrame:
    """Positives and negatives above each distinct score of each model."""
    return cumulative_from_counts(scored.groupBy("model_id", "score").agg(F.sum("p").alias("p"), F.sum("n").alias("n")),
                                  ["model_id"])


def compare_models(test: DataFrame, models: DataFrame, centers: DataFrame, out_dir: str) -> DataFrame:
    """DeLong's test of the AUC difference for each pair of models of one dataset.

    Both models score the same rows, so their errors are related.  A row's
    placement is the share of the other class that it beats, with ties counted
    half; the variance of the placements' differences gives the standard error.
    ``std_error`` is null with under two rows of a class, ``z`` also if the
    models place all rows alike.
    """
    scored = _save(score_vectors(test, models, centers), f"{out_dir}/scores")
    ranks = _save(score_ranks(scored), f"{out_dir}/ranks")
    auc = model_aucs(ranks)
    below = (F.col("n_neg") - F.col("n_above") - F.col("n") / 2.0) / F.nullif("n_neg", F.lit(0))
    above = (F.col("p_above") + F.col("p") / 2.0) / F.nullif("n_pos", F.lit(0))
    placed = scored.join(ranks.select("model_id", "score", below.alias("below"), above.alias("above")), ["model_id", "score"])
    placed = _save(placed.select("dataset_id", "example_id", "model_id", "p", "n", "below", "above"), f"{out_dir}/placed")

    def side(df: DataFrame, name: str, *values: str) -> DataFrame:
        return df.select("*", *[F.col(v).alias(f"{v}_{name}") for v in ("model_id", *values)]).drop("model_id", *values)

    of_model = models.select("dataset_id", "model_id").join(auc, "model_id", "left")
    pairs = side(of_model, "a", "auc").join(side(of_model, "b", "auc"), "dataset_id").where("model_id_a < model_id_b")
    classes = test.groupBy("dataset_id").agg(F.count_if(F.col("label") > 0).alias("n_pos"),
                                             F.count_if(F.col("label") < 0).alias("n_neg"))
    pairs = _save(pairs.join(classes, "dataset_id", "left").fillna(0, ["n_pos", "n_neg"]), f"{out_dir}/pairs")

    both = side(placed, "a", "below", "above").join(side(placed.drop("p", "n"), "b", "below", "above"),
                                                    ["dataset_id", "example_id"])
    # The mean difference is the same in both classes: that of the AUCs.  Taking
    # it off each difference before squaring keeps the variance exact near zero.
    keys = ["model_id_a", "model_id_b"]
    mean = F.col("auc_a") - F.col("auc_b")
    off = lambda of: F.pow(F.col(f"{of}_a") - F.col(f"{of}_b") - mean, F.lit(2.0))
    spread = both.join(pairs.select(*keys, "auc_a", "auc_b"), keys).groupBy(*keys).agg(
        F.sum(F.when(F.col("p") > 0, F.col("p") * off("below"))).alias("s_pos"),
        F.sum(F.when(F.col("n") > 0, F.col("n") * off("above"))).alias("s_neg"))
    variance = lambda s, n: F.col(s) / (F.col(n) - 1) / F.col(n)
    error = F.when((F.col("n_pos") > 1) & (F.col("n_neg") > 1),
                   F.sqrt(variance("s_pos", "n_pos") + variance("s_neg", "n_neg")))
    return pairs.join(spread, keys, "left").withColumn("std_error", error).select(
        "dataset_id", F.col("model_id_a").alias("model_a"), F.col("model_id_b").alias("model_b"), "n_pos", "n_neg",
        "auc_a", "auc_b", "std_error", F.when(F.col("std_error") >= 1e-12, mean / F.col("std_error")).alias("z"))


def model_comparison_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether saved models of one dataset really differ in test AUC; writes the comparison and the models left out."""
    out_dir = new_work_dir(spark, "model_comparison")
    inputs = study_inputs(spark, data_dir, out_dir)
    return _save(compare_models(inputs.test, inputs.models, inputs.centers, out_dir), f"{out_dir}/comparison")


def won_pairs(scores: np.ndarray, positive: np.ndarray) -> float:
    """Pairs of a positive and a negative row in which the positive scores higher, ties counted half."""
    negatives, positives = np.sort(scores[~positive]), scores[positive]
    return float(np.searchsorted(negatives, positives, "left").sum() + np.searchsorted(negatives, positives, "right").sum()) / 2


def shuffled_gains(p: dict, X: np.ndarray, positive: np.ndarray, shuffles: int, rng: np.random.Generator) -> np.ndarray:
    """Won pairs that shuffling each feature adds (mostly: takes), averaged over the shuffles.

    Only rows that get another value are scored again, and only that feature's
    part of their distances to the centres changes.
    """
    start = decision_values(p, X)[:, 0]
    # Scores reached in different ways tie if they agree to ten digits.
    scale = np.abs(start).max() or 1.0
    won = lambda scores: won_pairs(np.round(scores / scale, 10), positive)
    before = won(start)
    C, linear = p.get("centers"), p.get("linear")
    if C is not None:
        distances = km.sq_distances(X, C)
        K = np.exp(-p["gamma"] * distances)
    gains = np.zeros(X.shape[1])
    for j, old in enumerate(X.T):
        for _ in range(shuffles):
            new = rng.permutation(old)
            moved = np.flatnonzero(new != old)
            scores = start.copy()
            if linear is not None:
                scores[moved] += (new[moved] - old[moved]) * linear[j]
            if C is not None:
                nearer = (new[moved, None] - C[:, j]) ** 2 - (old[moved, None] - C[:, j]) ** 2
                scores[moved] += (np.exp(-p["gamma"] * np.maximum(distances[moved] + nearer, 0.0)) - K[moved]) @ p["weights"]
            gains[j] += (won(scores) - before) / shuffles
    return gains


def feature_importance(test: DataFrame, models: DataFrame, centers: DataFrame, out_dir: str, shuffles: int = 5,
                       block_rows: int = BLOCK_ROWS, seed: int = 29) -> DataFrame:
    """How much each model's test AUC falls when one feature's values are shuffled among the rows.

    Test sets above ``block_rows`` rows are dealt at random into blocks of
    about that size.  Values are shuffled, and pairs of rows compared, within
    blocks; as each is a random draw of the dataset, their sum estimates the
    AUC over all pairs.  So no task grows with the data, and only one number
    per block, model and feature is shuffled.  ``auc`` itself is exact.
    """
    spark = test.sparkSession
    auc = _save(model_aucs(score_ranks(_save(score_vectors(test, models, centers), f"{out_dir}/scores"))), f"{out_dir}/auc")
    blocks = test.groupBy("dataset_id").agg(F.ceil(F.count("*") / block_rows).alias("blocks"))
    dealt = test.join(blocks, "dataset_id").withColumn(
        "block", F.floor(uniform(seed, "dataset_id", "example_id") * F.col("blocks")))
    # A fixed number of partitions, as blocks are small in bytes but long to work on.
    dealt = dealt.select("dataset_id", "block", "example_id", "label", "features").repartition(
        shuffle_partitions(spark), "dataset_id", "block")

    params = collect_model_params(model_bases(models, centers))
    for wave in ap.waves(params, dict.fromkeys(params, 0)):
        shared = ap.broadcast_params(spark, {m: params[m] for m in wave})

        def study(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
            rows = rows.sort_values(["example_id", "label"])
            X, positive = np.vstack(rows.features), rows.label.to_numpy() > 0
            found = []
            for model_id, p in shared.value.items():
                if p["dataset_id"] == key[0]:
                    # All models of a dataset see the same shuffles.
                    rng = np.random.default_rng([seed, abs(int(key[0])), int(key[1])])
                    found.append(pd.DataFrame({
                        "model_id": model_id, "feature": np.arange(1, X.shape[1] + 1),
                        "gain": shuffled_gains(p, X, positive, shuffles, rng),
                        "pairs": float(positive.sum()) * float((~positive).sum())}))
            return pd.concat(found) if found else pd.DataFrame(columns=["model_id", "feature", "gain", "pairs"])

        dealt.where(F.col("dataset_id").isin([params[m]["dataset_id"] for m in wave])).groupBy("dataset_id", "block").applyInPandas(
            study, "model_id long, feature int, gain double, pairs double").write.mode("append").parquet(f"{out_dir}/gains")
        shared.unpersist()
    gains = (spark.read.schema("model_id long, feature int, gain double, pairs double").parquet(f"{out_dir}/gains") if params
             else spark.createDataFrame([], "model_id long, feature int, gain double, pairs double"))
    shuffled = F.col("auc") + F.col("gain") / F.nullif("pairs", F.lit(0.0))
    return gains.groupBy("model_id", "feature").agg(F.sum("gain").alias("gain"), F.sum("pairs").alias("pairs")).join(
        auc, "model_id").withColumn("auc_shuffled", shuffled).select(
        "model_id", "feature", "auc", "auc_shuffled", (F.col("auc") - F.col("auc_shuffled")).alias("importance"))


def feature_importance_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which features each saved model relies on; writes importances by model and the models left out."""
    out_dir = new_work_dir(spark, "feature_importance")
    inputs = study_inputs(spark, data_dir, out_dir)
    return write_partitioned(feature_importance(inputs.test, inputs.models, inputs.centers, out_dir),
                             f"{out_dir}/importance", "model_id")
