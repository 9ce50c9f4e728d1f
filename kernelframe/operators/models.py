"""Saved models and their bases, as DataFrames and as per-model parameters.

A model's decision value is
``intercept + linear_weights . x + sum_j weight_j exp(-gamma ||x - center_j||^2)``
with absent terms read as 0.  Bases are model-sized (basis size times
width), so they are gathered once per job, size-checked and broadcast.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KERNEL_KINDS = ("irwls", "kernel_sgd", "hybrid_sgd")
LINEAR_KINDS = ("linear_svm", "logistic")
ALL_KINDS = KERNEL_KINDS + LINEAR_KINDS


@dataclass
class FittedModel:
    """A model that a training job fitted, with absent terms None; fold is -1 without folds."""
    job: str
    kind: str
    dataset_id: int
    fold: int
    centers: np.ndarray | None = None
    gamma: float | None = None
    weights: np.ndarray | None = None
    intercept: float | None = None
    linear: np.ndarray | None = None


def distinct_centers(centers: DataFrame) -> DataFrame:
    """One row per (model_id, basis_id); re-delivered copies count once."""
    return centers.dropDuplicates(["model_id", "basis_id"])


def model_bases(models: DataFrame, centers: DataFrame) -> DataFrame:
    """One row per model with its basis in basis_id order.

    The per-model ``collect_list`` holds one model's basis, which is bounded by
    its declared size, never by the number of data rows.
    """
    basis = (distinct_centers(centers)
             .groupBy("model_id")
             .agg(F.array_sort(F.collect_list(F.struct("basis_id", "center", "weight"))).alias("b")))
    return (models.join(basis, "model_id", "left")
            .select("model_id", "dataset_id", "model_kind", "gamma", "intercept", "linear_weights",
                    "label_scheme",
                    F.coalesce(F.transform("b", lambda s: s["basis_id"]), F.array().cast("array<int>"))
                    .alias("basis_ids"),
                    F.coalesce(F.transform("b", lambda s: s["center"]),
                               F.array().cast("array<array<double>>")).alias("centers"),
                    F.coalesce(F.transform("b", lambda s: s["weight"]), F.array().cast("array<double>"))
                    .alias("weights")))


def collect_model_params(bases: DataFrame, parts: str = "all") -> dict[int, dict]:
    """Per-model parameters for the Arrow passes, keyed by model_id.

    ``parts`` selects the terms that enter the decision value:

    * ``all``     - intercept, linear weights and kernel terms, absent ones 0;
    * ``kernel``  - only the kernel terms (IRWLS models);
    * ``linear``  - ``[0, linear_weights]``: the intercept is read as 0;
    * ``layout``  - the model's own layout (kernel_sgd [1,k], hybrid [1,x,k],
      linear kinds [0, w]).
    """
    params: dict[int, dict] = {}
    for r in bases.collect():
        kind = r["model_kind"]
        centers = r["centers"] or []
        C = np.array(centers, dtype=float) if centers else None
        if C is not None and C.ndim != 2:
            raise ValueError(f"model {r['model_id']} has centres of unequal length")
        gamma = r["gamma"]
        p: dict = {"kind": kind, "dataset_id": r["dataset_id"]}
        use_kernel = parts in ("all", "kernel") or (parts == "layout" and kind in ("kernel_sgd", "hybrid_sgd"))
        use_linear = parts in ("all", "linear") or (parts == "layout" and kind in ("hybrid_sgd",) + LINEAR_KINDS)
        use_intercept = parts == "all" or (parts == "layout" and kind in ("kernel_sgd", "hybrid_sgd"))
        if use_kernel and C is not None and gamma is not None:
            p["centers"] = C
            p["gamma"] = float(gamma)
            p["weights"] = np.array(r["weights"], dtype=float)
        if use_linear and r["linear_weights"] is not None:
            p["linear"] = np.array(r["linear_weights"], dtype=float)
        if use_intercept and r["intercept"] is not None:
            p["intercept"] = float(r["intercept"])
        params[int(r["model_id"])] = p
    return params


def kernel_basis_params(bases: DataFrame) -> dict[int, dict]:
    """centres, gamma and stored weights of kernel models (gamma not null)."""
    params = {}
    for r in bases.where(F.col("gamma").isNotNull()).collect():
        centers = r["centers"] or []
        params[int(r["model_id"])] = {
            "dataset_id": r["dataset_id"],
            "kind": r["model_kind"],
            "centers": np.array(centers, dtype=float) if centers else np.zeros((0, 0)),
            "gamma": float(r["gamma"]),
            "weights": np.array(r["weights"], dtype=float),
            "basis_ids": list(r["basis_ids"]),
        }
    return params
