"""Registration of freshly trained models in the tables that scoring jobs read."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kernelframe.config import new_work_dir
from kernelframe.operators import metrics
from kernelframe.operators.models import FittedModel
from kernelframe.sources.tables import SCHEMAS, read_table, table_path


def register_models(spark: SparkSession, data_dir: str, fitted: list[FittedModel], out_dir: str) -> DataFrame:
    """Write the models and centres of ``data_dir`` and the new ones to ``out_dir``.

    Earlier rows stay as they are; new models are numbered on from the largest
    id, in the order given.  Centres are written first, so that no model is
    listed before its whole basis is stored.  Returns (training_job,
    dataset_id, fold, model_id, model_kind, gamma, n_centers) per new model.
    """
    models, centers = read_table(spark, data_dir, "models"), read_table(spark, data_dir, "model_centers")
    last = max((models.agg(F.max("model_id")).first()[0] or 0, centers.agg(F.max("model_id")).first()[0] or 0))
    listed, basis, added = [], [], []
    for model_id, m in enumerate(fitted, last + 1):
        size = None if m.centers is None else len(m.centers)
        gamma = None if m.gamma is None else float(m.gamma)
        intercept = None if m.intercept is None else float(m.intercept)
        listed.append((model_id, m.dataset_id, m.kind, gamma, size, intercept,
                       None if m.linear is None else m.linear.tolist(), "signed"))
        basis.extend((model_id, i, m.centers[i].tolist(), float(m.weights[i])) for i in range(size or 0))
        added.append((m.job, m.dataset_id, m.fold, model_id, m.kind, gamma, size))
    new_basis = spark.createDataFrame(basis, SCHEMAS["model_centers"])
    centers.unionByName(new_basis).write.parquet(table_path(out_dir, "model_centers"))
    new_models = spark.createDataFrame(listed, SCHEMAS["models"][:-1]).withColumn("trained_at", F.current_timestamp())
    models.unionByName(new_models).write.parquet(table_path(out_dir, "models"))
    return spark.createDataFrame(added, "training_job string, dataset_id long, fold int, model_id long, "
                                        "model_kind string, gamma double, n_centers int")
