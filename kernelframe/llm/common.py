"""Helpers shared by the training-data operators."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kernelframe.config import new_work_dir

# Most rows a join side may have to be broadcast.  Such sides hold a few
# numbers or short names per row, so this bounds them to some tens of MB.
BROADCAST_ROWS = 500_000


def lower_ascii(text: Column) -> Column:
    """Lower-case A-Z and leave every other character as it is.

    ``lower`` does just that for pure ASCII text, where it is several times
    faster than ``translate``.
    """
    ascii_only = F.octet_length(text) == F.length(text)
    return F.when(ascii_only, F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase))


def free_name(df: DataFrame, name: str) -> str:
    """A column name that a frame doesn't have yet, whatever case it uses."""
    taken = {c.lower() for c in df.columns}
    while name in taken:
        name += "_"
    return name


class Scratch:
    """One run's intermediate tables in the cluster's shared checkpoint folder."""

    def __init__(self, spark: SparkSession, name: str):
        self.spark = spark
        self.folder = new_work_dir(spark, name)

    def save(self, df: DataFrame, name: str) -> DataFrame:
        """Write a frame as Parquet and return it read back, its lineage cut."""
        path = f"{self.folder}/{name}"
        df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def discard(self, name: str) -> None:
        """Delete a table that this run saved and no longer reads."""
        path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{self.folder}/{name}")
        path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


def join_saved(left: DataFrame, right: DataFrame, on, how: str = "inner",
               max_rows: int = BROADCAST_ROWS) -> DataFrame:
    """Join with a saved table of narrow rows: broadcast up to max_rows rows, shuffled beyond.

    A shuffled join reads both sides straight from their exchanges, so
    adaptive execution can split a hot key.
    """
    if right.count() <= max_rows:
        right = F.broadcast(right)
    return left.join(right, on, how)
