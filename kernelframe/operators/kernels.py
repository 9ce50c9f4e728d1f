"""Gaussian kernel operators over bases and examples.

Basis-only operators (similarity to the first centre, the basis kernel
matrix) are model-sized and written as plain column expressions.  Operators
over examples pair each example with the models of its dataset and compute
kernel rows in vectorised Arrow batches.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kernelframe.functions import arrow_passes as ap
from kernelframe.functions.columns import rbf
from kernelframe.functions.kernel_math import BASIS_RIDGE
from kernelframe.operators.models import distinct_centers, kernel_basis_params, model_bases

logger = logging.getLogger(__name__)

VEC = T.ArrayType(T.DoubleType())


def rbf_similarity(models: DataFrame, centers: DataFrame) -> DataFrame:
    """exp(-gamma ||c - c_0||^2) of each basis point against basis point 0 of its model."""
    c = distinct_centers(centers)
    first = c.where(F.col("basis_id") == 0).select("model_id", F.col("center").alias("c0"))
    g = models.where(F.col("gamma").isNotNull()).select("model_id", "gamma")
    same = F.col("c0").isNotNull() & (F.size("center") == F.size("c0"))
    return (c.join(g, "model_id").join(first, "model_id", "left")
            .select("model_id", "basis_id",
                    F.when(same, rbf(F.col("center"), F.col("c0"), F.col("gamma"))).alias("similarity")))


def rbf_kernel_matrix(models: DataFrame, centers: DataFrame) -> DataFrame:
    """All ordered basis pairs of each kernel model: k and k + 1e-6 on the diagonal.

    The output is the m x m matrix itself, so its size is the basis size
    squared; the self-join is keyed by model and never touches data rows.
    """
    c = distinct_centers(centers)
    g = models.where(F.col("gamma").isNotNull()).select("model_id", "gamma")
    a = c.join(g, "model_id").select("model_id", "gamma", F.col("basis_id").alias("i"),
                                     F.col("center").alias("ci"))
    b = c.select("model_id", F.col("basis_id").alias("j"), F.col("center").alias("cj"))
    k = F.when(F.col("i") == F.col("j"), F.lit(1.0)).otherwise(rbf(F.col("ci"), F.col("cj"), F.col("gamma")))
    return (a.join(b, "model_id")
            .select("model_id", "i", "j", k.alias("k"))
            .withColumn("k_c", F.when(F.col("i") == F.col("j"), F.col("k") + BASIS_RIDGE)
                        .otherwise(F.col("k"))))


def model_example_pairs(examples: DataFrame, models: DataFrame) -> DataFrame:
    """Each example paired with every selected model of its dataset, as a grouped frame.

    ``models`` is the model catalogue (one row per model), joined on
    dataset_id; Spark broadcasts it when its size is under the join threshold.
    """
    return (examples.join(models.select("model_id", "dataset_id"), "dataset_id")
            .select(F.col("model_id").alias("gid"), "model_id", "example_id", "split", "label",
                    F.col("label").alias("y"), F.col("features").alias("x")))


def _width_ok(params: dict, widths: dict[int, int] | None) -> dict:
    """Keep models whose centres and linear weights match their dataset's width.

    Models that fail are the ones validate_models reports; the others go on
    without them, and the log names those left out.
    """
    if widths is None:
        return params

    def fits(p: dict) -> bool:
        d = widths.get(p["dataset_id"])
        if d is None:
            return True
        C = p.get("centers")
        if C is not None and C.shape[0] > 0 and C.shape[1] != d:
            return False
        lin = p.get("linear")
        return lin is None or len(lin) == d

    kept = {g: p for g, p in params.items() if fits(p)}
    if len(kept) < len(params):
        logger.warning("models left out, as their width isn't their dataset's: %s", sorted(params.keys() - kept.keys()))
    return kept


def kernel_rows(examples: DataFrame, models: DataFrame, centers: DataFrame, kinds: tuple[str, ...] | None,
                layout: str, widths: dict[int, int] | None = None) -> DataFrame:
    """Per (model, example): kernel features in a layout 'k', 'one_k' or 'one_x_k'."""
    spark = examples.sparkSession
    sel = models.where(F.col("gamma").isNotNull())
    if kinds is not None:
        sel = sel.where(F.col("model_kind").isin(*kinds))
    params = _width_ok(kernel_basis_params(model_bases(sel, centers)), widths)
    for p in params.values():
        p["layout"] = layout
    bc = ap.broadcast_params(spark, params)
    pairs = model_example_pairs(examples, sel.where(F.col("model_id").isin(list(params) or [-1])))
    return ap.row_pass(pairs, bc, ["model_id", "example_id", "split", "label"], [("features", VEC)],
                       kind="features")


def rbf_features(examples, models, centers, widths=None) -> DataFrame:
    """[k_1..k_m] against each kernel model's basis, for every example of its dataset."""
    return kernel_rows(examples, models, centers, None, "k", widths)


def kernel_expansion(examples, models, centers, widths=None) -> DataFrame:
    """[1, k_1..k_m] for kernel gradient models: the layout of kernel SGD training."""
    return kernel_rows(examples, models, centers, ("kernel_sgd",), "one_k", widths)


def hybrid_expansion(examples, models, centers, widths=None) -> DataFrame:
    """[1, x, k_1..k_m] for hybrid models."""
    return kernel_rows(examples, models, centers, ("hybrid_sgd",), "one_x_k", widths)


def dataset_widths(spark: SparkSession, datasets: DataFrame, csv_widths: DataFrame | None) -> dict[int, int]:
    """Each dataset's vector width: declared, or inferred from its comma-separated lines."""
    widths = {int(r["dataset_id"]): int(r["n_features"])
              for r in datasets.where(F.col("n_features").isNotNull()).select("dataset_id", "n_features").collect()}
    if csv_widths is not None:
        for r in csv_widths.collect():
            widths.setdefault(int(r["dataset_id"]), int(r["width"]))
    return widths
