"""Rows in blocks, for passes that read the same rows again and again.

Spark hands rows to Python value by value, which for short vectors takes far
longer than the arithmetic of a pass.  A block holds many rows of one group as
serialised Arrow data: Spark stores and moves it as one value, and a task reads
it without copying.
"""

from __future__ import annotations

from collections.abc import Iterator
from weakref import WeakKeyDictionary

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kernelframe.functions.vectors import is_packed

# Arrow bytes of rows that a task gathers before it cuts them into blocks by group.
GATHERED_BYTES = 16 * 1024 * 1024
BLOCK_SCHEMA = "gid long, n long, width int, rows binary"

_blocks: WeakKeyDictionary = WeakKeyDictionary()


def _cut(batches: list[pa.RecordBatch]) -> Iterator[tuple[int, pa.RecordBatch]]:
    """(gid, its rows in their order) for each group in some batches."""
    table = pa.Table.from_batches(batches).combine_chunks()
    gids = table["gid"].to_numpy()
    order = np.argsort(gids, kind="stable")
    cuts = np.flatnonzero(np.diff(gids[order])) + 1
    for rows in np.split(order, cuts):
        yield int(gids[rows[0]]), table.take(pa.array(rows)).combine_chunks().to_batches()[0]


def row_blocks(frame: DataFrame) -> DataFrame:
    """Rows of ``frame`` (``gid``, ``x`` and others) as blocks: gid, number of rows, longest vector, rows."""
    packed = is_packed(frame, "x")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def blocks(gathered):
            for gid, rows in _cut(gathered):
                x = rows.column("x")
                width = pc.max(x.field("size") if packed else pc.list_value_length(x)).as_py()
                sink = pa.BufferOutputStream()
                with pa.ipc.new_stream(sink, rows.schema) as out:
                    out.write_batch(rows)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([gid], pa.int64()), pa.array([rows.num_rows], pa.int64()), pa.array([width], pa.int32()),
                     pa.array([sink.getvalue().to_pybytes()], pa.binary())], names=["gid", "n", "width", "rows"])

        gathered, nbytes = [], 0
        for batch in batches:
            if batch.num_rows:
                gathered.append(batch)
                nbytes += batch.nbytes
            if nbytes > GATHERED_BYTES:
                yield from blocks(gathered)
                gathered, nbytes = [], 0
        if gathered:
            yield from blocks(gathered)

    return frame.mapInArrow(run, BLOCK_SCHEMA)


def plain_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Batches of rows, whether they come plain or in blocks."""
    for batch in batches:
        if "rows" not in batch.schema.names:
            yield batch
            continue
        for block in batch.column("rows"):
            yield from pa.ipc.open_stream(block.as_buffer())


def block_rows(blocks: DataFrame, schema) -> DataFrame:
    """The rows of some blocks as a plain frame, whose passes read the blocks instead."""
    frame = blocks.select("rows").mapInArrow(plain_batches, schema)
    _blocks[frame] = blocks
    return frame


def pass_input(frame: DataFrame, columns: list[str], gids: list[int] | None = None) -> DataFrame:
    """What a pass over some columns and groups of ``frame`` reads: its blocks if it has any."""
    blocks = _blocks.get(frame)
    found = frame.select(*columns) if blocks is None else blocks.select("gid", "rows")
    return found if gids is None else found.where(F.col("gid").isin(gids))


def group_shapes(frame: DataFrame) -> dict[int, tuple[int, int]]:
    """(rows, longest vector) per group: one small keyed aggregation."""
    blocks = _blocks.get(frame)
    if blocks is None:
        blocks = frame.select("gid", F.lit(1).alias("n"), (F.col("x.size") if is_packed(frame, "x") else F.size("x")).alias("width"))
    found = blocks.groupBy("gid").agg(F.sum("n").alias("n"), F.max("width").alias("width")).collect()
    return {int(r["gid"]): (int(r["n"]), r["width"]) for r in found}
