"""Jobs that apply saved models to the examples of their datasets.

Each function takes a Spark session and a data folder and returns a
DataFrame; nothing is collected except model-sized parameters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kernelframe.operators import kernels, scoring
from kernelframe.plans.catalog import model_inputs
from kernelframe.sources.tables import read_table


def rbf_similarity_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return kernels.rbf_similarity(read_table(spark, data_dir, "models"),
                                  read_table(spark, data_dir, "model_centers"))


def rbf_kernel_matrix_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return kernels.rbf_kernel_matrix(read_table(spark, data_dir, "models"),
                                     read_table(spark, data_dir, "model_centers"))


def rbf_features_table(spark: SparkSession, data_dir: str) -> DataFrame:
    mi = model_inputs(spark, data_dir, kernel_only=True)
    return kernels.rbf_features(mi.examples, mi.models, mi.centers, mi.widths)


def kernel_expansion_table(spark: SparkSession, data_dir: str) -> DataFrame:
    mi = model_inputs(spark, data_dir, kinds=("kernel_sgd",))
    return kernels.kernel_expansion(mi.examples, mi.models, mi.centers, mi.widths)


def hybrid_expansion_table(spark: SparkSession, data_dir: str) -> DataFrame:
    mi = model_inputs(spark, data_dir, kinds=("hybrid_sgd",))
    return kernels.hybrid_expansion(mi.examples, mi.models, mi.centers, mi.widths)


def kernel_score_table(spark: SparkSession, data_dir: str) -> DataFrame:
    mi = model_inputs(spark, data_dir, kinds=("irwls",))
    return scoring.kernel_score(mi.examples, mi.models, mi.centers, mi.widths)


def linear_score_table(spark: SparkSession, data_dir: str) -> DataFrame:
    mi = model_inputs(spark, data_dir, kinds=("kernel_sgd", "hybrid_sgd", "linear_svm", "logistic"))
    return scoring.linear_score(mi.examples, mi.models, mi.centers, mi.widths)


def predict_class_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return scoring.predict_class(read_table(spark, data_dir, "scored_rows"),
                                 read_table(spark, data_dir, "models"))
