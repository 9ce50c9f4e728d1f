"""Inputs shared by the model-level jobs: examples, models, bases and widths.

Each job reads only the datasets that have a model of the kinds it needs;
the restriction is a semi-join applied to the raw line tables.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kernelframe.operators.kernels import dataset_widths
from kernelframe.sources import csv as csv_source
from kernelframe.sources.examples import examples_for
from kernelframe.sources.tables import read_table


@dataclass
class ModelInputs:
    models: DataFrame
    centers: DataFrame
    datasets: DataFrame
    examples: DataFrame
    widths: dict[int, int]

    @property
    def train(self) -> DataFrame:
        return self.examples.where(F.col("split") == "train")


def model_inputs(spark: SparkSession, data_dir: str, kinds: tuple[str, ...] | None = None,
                 kernel_only: bool = False) -> ModelInputs:
    models = read_table(spark, data_dir, "models")
    if kinds is not None:
        models = models.where(F.col("model_kind").isin(*kinds))
    if kernel_only:
        models = models.where(F.col("gamma").isNotNull())
    datasets = read_table(spark, data_dir, "datasets")
    wanted = models.select("dataset_id").distinct()
    csv_lines = read_table(spark, data_dir, "csv_lines").join(wanted, "dataset_id", "left_semi")
    widths = dataset_widths(spark, datasets,
                            csv_source.infer_widths(csv_source._csv_fields(csv_lines)))
    return ModelInputs(models=models, centers=read_table(spark, data_dir, "model_centers"),
                       datasets=datasets, examples=examples_for(spark, data_dir, wanted), widths=widths)


def dataset_params(datasets: DataFrame) -> dict[int, dict]:
    """sigma, C, basis size and scheme per dataset, from the (small) catalogue."""
    return {int(r["dataset_id"]): r.asDict() for r in datasets.collect()}
