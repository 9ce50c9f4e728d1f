"""Grouped frames: the persisted row set every iterative trainer loops over.

A trainer fits many independent groups (datasets, models, folds, grid
points) at once.  Its rows are one persisted DataFrame of ``gid, y, x`` (and
optionally a row id), spread round-robin over the cluster so that a group
holding a third of all rows is still processed by every task.  Loop state
(weights, centres) lives on the driver and is model-sized, so the plan of
each pass stays the same short plan over the persisted rows.
"""

from __future__ import annotations

from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kernelframe.config import default_parallelism
from kernelframe.functions.arrow_passes import known_partitions, remember_partitions
from kernelframe.functions.blocks import block_rows, group_shapes, row_blocks
from kernelframe.functions.vectors import packed


# Stored bytes of input per partition of a grouped frame.
PARTITION_BYTES = 64 * 1024 * 1024


def input_bytes(df: DataFrame) -> int:
    """Stored size of all tables a frame reads, which Spark knows without running it.

    Rows that exist only in memory count as nothing.
    """
    leaves = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    sizes = [int(leaves.apply(i).stats().sizeInBytes()) for i in range(leaves.size())]
    return sum(size for size in sizes if size < 1 << 62)


def data_partitions(df: DataFrame, partition_bytes: int = PARTITION_BYTES) -> int:
    """Partitions to spread a frame over: in proportion to its input, and at least one per core."""
    return max(-(-input_bytes(df) // partition_bytes), default_parallelism(df.sparkSession))


def grouped_frame(rows: DataFrame, gid: str, y: str = "label", x: str = "features",
                  rid: str | None = None, partitions: int | None = None,
                  extra: tuple[str, ...] = ()) -> DataFrame:
    """Project rows to ``gid, y, x[, rid]`` (plus ``extra``) and spread them evenly over partitions.

    Vectors are packed, so that wide sparse ones stay as small as their input.
    Their number follows the size of the input unless ``partitions`` sets it.
    """
    cols = [F.col(gid).cast("long").alias("gid"), F.col(y).cast("double").alias("y"), packed(rows, x).alias("x")]
    if rid is not None:
        cols.append(F.col(rid).cast("long").alias("rid"))
    cols.extend(F.col(c) for c in extra)
    n = partitions or data_partitions(rows)
    return remember_partitions(rows.select(*cols).repartition(n), n)


@contextmanager
def persisted(df: DataFrame, in_blocks: bool = True):
    """Keep a grouped frame cached for the duration of a loop and release it afterwards.

    It is kept in blocks, which passes read quickly.  Loops that select single
    rows in each round do better without.
    """
    kept = (row_blocks(df) if in_blocks else df).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        yield remember_partitions(block_rows(kept, df.schema), known_partitions(df)) if in_blocks else kept
    finally:
        kept.unpersist()


def group_counts(frame: DataFrame) -> dict[int, int]:
    """Rows per group: one small keyed aggregation."""
    return {g: n for g, (n, _) in group_shapes(frame).items()}
