"""Keyed upserts into a versioned Parquet table: the latest version of each key wins.

A merge only writes its own batch, in a folder named for it, so its cost
doesn't depend on the table's size and a replayed batch replaces itself.
Readers take each key's row with the greatest ordering column, which makes
the result independent of the order and the boundaries of the batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kernelframe.config import path_exists


def merge_batch(batch: DataFrame, table: str, batch_id) -> None:
    """Add one batch of row versions to a table; merging it again changes nothing."""
    batch.write.mode("overwrite").parquet(f"{table}/batch={batch_id}")


def merge_days(rows: DataFrame, table: str, by: str) -> None:
    """Add the batches of many days in one pass, each in a folder named for its value of ``by``.

    Days merged again replace themselves; other days stay as they are.
    """
    (rows.hint("rebalance", by).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(by).parquet(table))


def read_latest(spark: SparkSession, table: str, schema: T.StructType, keys: list[str], order: str) -> DataFrame:
    """The row of each key with the greatest ``order``; no rows if nothing was merged yet."""
    if not path_exists(spark, table):
        return spark.createDataFrame([], schema)
    others = [c for c in schema.names if c not in keys]
    return (spark.read.schema(schema).parquet(table).groupBy(*keys)
            .agg(F.max_by(F.struct(*others), F.col(order)).alias("v"))
            .select(*keys, "v.*").select(*schema.names))
