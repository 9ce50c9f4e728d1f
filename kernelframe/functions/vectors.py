"""Arrow-batched vector helpers for work that built-in expressions do badly.

Turning sparse (index, value) lists into dense vectors is a scatter; as a
Spark expression it needs one map lookup per output entry.  Here each Arrow
batch is scattered with one NumPy assignment instead.

Rows that training reads again and again are *packed*: a vector that is mostly
zeros keeps only its other entries (``at``, counted from 0, and ``entries``),
any other is kept whole, with a null ``at``.  Packing loses nothing, not even
the sign of a zero.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def densify_batch(indices: pa.Array, values: pa.Array, width: pa.Array) -> pa.Array:
    """Scatter 1-based sparse entries into dense rows of the given widths."""
    if isinstance(indices, pa.ChunkedArray):
        indices = indices.combine_chunks()
    if isinstance(values, pa.ChunkedArray):
        values = values.combine_chunks()
    if isinstance(width, pa.ChunkedArray):
        width = width.combine_chunks()
    n = len(width)
    w = np.nan_to_num(width.to_numpy(zero_copy_only=False).astype("float64"), nan=0.0).astype(np.int64)
    starts = np.zeros(n + 1, dtype=np.int64)
    np.cumsum(w, out=starts[1:])
    out = np.zeros(int(starts[-1]), dtype=np.float64)
    if len(indices) and pc.sum(pc.list_value_length(indices)).as_py():
        flat_idx = pc.list_flatten(indices).to_numpy(zero_copy_only=False).astype(np.int64)
        flat_val = pc.list_flatten(values).to_numpy(zero_copy_only=False).astype(np.float64)
        parents = pc.list_parent_indices(indices).to_numpy(zero_copy_only=False)
        out[starts[parents] + flat_idx - 1] = flat_val
    return pa.ListArray.from_arrays(pa.array(starts.astype(np.int32)), pa.array(out))


densify_udf = F.arrow_udf(densify_batch, T.ArrayType(T.DoubleType()))


PACKED_TYPE = T.StructType([T.StructField("size", T.IntegerType()), T.StructField("at", T.ArrayType(T.IntegerType())),
                            T.StructField("entries", T.ArrayType(T.DoubleType()))])
# Numbers and rows of the dense vectors that are worked on together.  Results for
# so few rows, such as their distances to all centres, mostly stay in the processor's cache.
CHUNK_VALUES = 4_000_000
CHUNK_ROWS = 2_000


def _plain(arr) -> pa.Array:
    return arr.combine_chunks() if isinstance(arr, pa.ChunkedArray) else arr


class ListColumn:
    """A list Arrow column decoded once: flat values and row offsets."""

    def __init__(self, arr: pa.Array, dtype=np.float64):
        self.lengths = pc.fill_null(pc.list_value_length(arr), 0).to_numpy(zero_copy_only=False).astype(np.int64)
        self.flat = pc.list_flatten(arr).to_numpy(zero_copy_only=False).astype(dtype, copy=False)
        self.starts = np.zeros(len(self.lengths) + 1, dtype=np.int64)
        np.cumsum(self.lengths, out=self.starts[1:])

    def rows(self, rows: np.ndarray) -> np.ndarray:
        """The given rows as a dense (len(rows) x d) matrix; all must share one length."""
        d = _shared_length(self.lengths, rows)
        return self.flat[self.starts[rows][:, None] + np.arange(d)[None, :]]

    def places(self, rows: np.ndarray) -> np.ndarray:
        """Where the values of the given rows stand in ``flat``, row after row."""
        n = self.lengths[rows]
        return np.repeat(self.starts[rows] - np.cumsum(n) + n, n) + np.arange(n.sum())


class PackedColumn:
    """A column of packed vectors, made dense for the rows asked for."""

    def __init__(self, arr: pa.StructArray):
        size, at, entries = arr.flatten()
        self.lengths = pc.fill_null(size, 0).to_numpy(zero_copy_only=False).astype(np.int64)
        self.whole = pc.is_null(at).to_numpy(zero_copy_only=False)
        self.at, self.entries = ListColumn(at, np.int64), ListColumn(entries)

    def rows(self, rows: np.ndarray) -> np.ndarray:
        """The given rows as a dense (len(rows) x d) matrix; all must share one length."""
        whole = self.whole[rows]
        if whole.all():
            return self.entries.rows(rows)
        out = np.zeros((len(rows), _shared_length(self.lengths, rows)))
        if whole.any():
            out[whole] = self.entries.rows(rows[whole])
        sparse = rows[~whole]
        out[np.repeat(np.flatnonzero(~whole), self.at.lengths[sparse]), self.at.flat[self.at.places(sparse)]] = \
            self.entries.flat[self.entries.places(sparse)]
        return out


def _shared_length(lengths: np.ndarray, rows: np.ndarray) -> int:
    if len(rows) == 0:
        return 0
    d = int(lengths[rows[0]])
    if np.any(lengths[rows] != d):
        raise ValueError("vectors of one group differ in length")
    return d


def vector_column(arr: pa.Array) -> ListColumn | PackedColumn:
    """Decode a column of plain or packed vectors."""
    arr = _plain(arr)
    return PackedColumn(arr) if pa.types.is_struct(arr.type) else ListColumn(arr)


def row_chunks(column: ListColumn | PackedColumn, rows: np.ndarray) -> Iterator[np.ndarray]:
    """Split rows of one length so that each part's dense matrix stays small."""
    step = min(CHUNK_ROWS, max(1, CHUNK_VALUES // max(int(column.lengths[rows[0]]), 1))) if len(rows) else 1
    for start in range(0, len(rows), step):
        yield rows[start:start + step]


def pack_batch(vectors: pa.Array) -> pa.Array:
    """Keep only the entries other than zero of vectors that are mostly zeros."""
    column = ListColumn(_plain(vectors))
    filled = column.flat.view(np.int64) != 0
    before = np.concatenate([[0], np.cumsum(filled)])
    n_filled = before[column.starts[1:]] - before[column.starts[:-1]]
    whole = 2 * n_filled >= column.lengths
    row = np.repeat(np.arange(len(whole)), column.lengths)
    kept = filled | whole[row]
    n_kept = np.where(whole, column.lengths, n_filled)
    listed = kept & ~whole[row]
    at = (np.arange(len(row)) - column.starts[row])[listed]
    ends = lambda n: pa.array(np.concatenate([[0], np.cumsum(n)]).astype(np.int32))
    return pa.StructArray.from_arrays(
        [pa.array(column.lengths.astype(np.int32)),
         pa.ListArray.from_arrays(ends(np.where(whole, 0, n_filled)), pa.array(at.astype(np.int32)), mask=pa.array(whole)),
         pa.ListArray.from_arrays(ends(n_kept), pa.array(column.flat[kept]))], names=PACKED_TYPE.names)


def unpack_batch(packed: pa.Array) -> pa.Array:
    """Packed vectors as plain ones."""
    column = PackedColumn(_plain(packed))
    starts = np.concatenate([[0], np.cumsum(column.lengths)])
    out = np.zeros(int(starts[-1]))
    whole, sparse = np.flatnonzero(column.whole), np.flatnonzero(~column.whole)
    n = column.lengths[whole]
    out[np.repeat(starts[whole] - np.cumsum(n) + n, n) + np.arange(n.sum())] = column.entries.flat[column.entries.places(whole)]
    out[np.repeat(starts[sparse], column.at.lengths[sparse]) + column.at.flat[column.at.places(sparse)]] = \
        column.entries.flat[column.entries.places(sparse)]
    return pa.ListArray.from_arrays(pa.array(starts.astype(np.int32)), pa.array(out))


pack_udf = F.arrow_udf(pack_batch, PACKED_TYPE)
unpack_udf = F.arrow_udf(unpack_batch, T.ArrayType(T.DoubleType()))


def is_packed(frame: DataFrame, name: str) -> bool:
    return isinstance(frame.schema[name].dataType, T.StructType)


def packed(frame: DataFrame, name: str) -> Column:
    """A vector column of ``frame``, packed if it isn't yet."""
    return F.col(name) if is_packed(frame, name) else pack_udf(F.col(name))


def unpacked(frame: DataFrame, name: str) -> Column:
    """A vector column of ``frame`` as plain arrays."""
    return unpack_udf(F.col(name)) if is_packed(frame, name) else F.col(name)
