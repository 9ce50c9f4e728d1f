"""Vectorised passes over grouped rows, run with ``DataFrame.mapInArrow``.

A *grouped frame* has one row per (group, example) with columns ``gid``
(long), ``y`` (double label) and ``x`` (a plain or packed vector).  A group is one model,
one dataset, one fold or one grid point; each group's model-sized parameters
(basis, weights, gamma) travel to the executors in one size-checked
broadcast, and rows of all groups are processed together in the same pass.

Two kinds of pass exist:

* **row passes** return one output row per input row (scores, kernel rows,
  nearest-centre distances);
* **block-sum passes** add up per-group matrices inside each task and emit
  one partial per (group, key) when the task's input is exhausted.  Spark then
  sums the partials by (group, key) with an ordinary aggregation, so the
  driver receives one model-sized result per group no matter how many rows
  or partitions there are.  Rows of a hot group are spread over all tasks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from weakref import WeakKeyDictionary

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kernelframe.config import BROADCAST_LIMIT_BYTES, DRIVER_VALUES_LIMIT, default_parallelism
from kernelframe.functions import kernel_math as km
from kernelframe.functions.blocks import pass_input, plain_batches
from kernelframe.functions.draws import MiniBatch
from kernelframe.functions.vectors import ListColumn, row_chunks, vector_column

# Rows per NumPy chunk inside a batch, bounded so that chunk x width stays small.
_CHUNK_VALUES = 4_000_000
# Per-task partials are added on the driver while all of them together hold at
# most this many numbers; beyond it Spark adds them in a shuffle first, so that
# what the driver receives doesn't grow with the number of tasks.
RAW_PARTIALS_LIMIT = 250_000
# Numbers of several groups that one pass returns to the driver together.  It
# holds them a few times over: as parameters, as Arrow data and as sums.
WAVE_VALUES = 4_000_000


# Executor side ---------------------------------------------------------------------------


def _col(batch: pa.RecordBatch, name: str):
    arr = batch.column(batch.schema.get_field_index(name))
    return arr.combine_chunks() if isinstance(arr, pa.ChunkedArray) else arr


def iter_groups(gids: np.ndarray):
    """(gid, row positions) for each group present in a batch."""
    order = np.argsort(gids, kind="stable")
    sg = gids[order]
    cuts = np.flatnonzero(sg[1:] != sg[:-1]) + 1
    starts = np.r_[0, cuts]
    ends = np.r_[cuts, len(sg)]
    for s, e in zip(starts, ends):
        yield int(sg[s]), order[s:e]


def _chunks(n: int, width: int):
    step = max(1, _CHUNK_VALUES // max(width, 1))
    for s in range(0, n, step):
        yield s, min(n, s + step)


def expand(p: dict, X: np.ndarray) -> np.ndarray:
    """Rows in a group's layout: 'x', 'k', 'one_x' ([1,x]), 'one_k' ([1,k]) or 'one_x_k'."""
    layout = p.get("layout", "k")
    parts = []
    if layout.startswith("one"):
        parts.append(np.ones((X.shape[0], 1)))
    if layout in ("x", "one_x", "one_x_k"):
        parts.append(X)
    if layout in ("k", "one_k", "one_x_k"):
        parts.append(km.rbf(X, p["centers"], p["gamma"]))
    return np.hstack(parts) if len(parts) > 1 else parts[0]


def decision_values(p: dict, X: np.ndarray) -> np.ndarray:
    """intercept + X w_lin + K(X, C) B for a group; one column per weight vector."""
    q = p.get("n_out", 1)
    out = np.zeros((X.shape[0], q))
    for s, e in _chunks(X.shape[0], max(X.shape[1], len(p.get("centers", ())) or 1)):
        Xs = X[s:e]
        acc = out[s:e]
        if p.get("intercept") is not None:
            acc += np.asarray(p["intercept"], dtype=float)
        if p.get("linear") is not None:
            acc += (Xs @ np.asarray(p["linear"]).reshape(Xs.shape[1], -1))
        C = p.get("centers")
        if C is not None and C.shape[0] > 0:
            acc += km.rbf(Xs, C, p["gamma"]) @ np.asarray(p["weights"]).reshape(C.shape[0], -1)
    return out


def make_row_pass(bc, keep: list[str], outputs: list[tuple[str, str]], kind: str) -> Callable:
    """A mapInArrow function adding per-row outputs for every group.

    ``kind`` is 'score' (columns of decision values), 'features' (one list
    column in the group's layout) or 'nearest' (index and squared distance of
    the nearest centre, ties to the lower index).
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        params = bc.value
        names = keep + [name for name, _ in outputs]
        for batch in plain_batches(batches):
            if batch.num_rows == 0:
                continue
            gids = _col(batch, "gid").to_numpy(zero_copy_only=False)
            xs = vector_column(_col(batch, "x"))
            order, results = [], []
            for g, rows in ((g, part) for g, rows in iter_groups(gids) for part in row_chunks(xs, rows)):
                X = xs.rows(rows)
                p = params[g]
                if kind == "score":
                    results.append(decision_values(p, X))
                elif kind == "features":
                    results.append(expand(p, X))
                else:
                    j, dmin = km.nearest_centres(X, p["centers"])
                    results.append(np.column_stack([j, dmin]))
                order.append(rows)
            idx = pa.array(np.concatenate(order))
            cols = [_col(batch, c).take(idx) for c in keep]
            if kind == "score":
                S = np.vstack(results)
                cols += [pa.array(S[:, j]) for j in range(len(outputs))]
            elif kind == "features":
                lengths = np.concatenate([np.full(r.shape[0], r.shape[1]) for r in results])
                offsets = np.zeros(len(lengths) + 1, dtype=np.int32)
                np.cumsum(lengths, out=offsets[1:])
                flat = np.concatenate([r.ravel() for r in results])
                cols.append(pa.ListArray.from_arrays(pa.array(offsets), pa.array(flat)))
            else:
                R = np.vstack(results)
                cols += [pa.array(R[:, 0].astype(np.int32)), pa.array(R[:, 1])]
            yield pa.RecordBatch.from_arrays(cols, names=names)
    return run


# Block-sum kernels: (params, y, X, extras) -> (keys, matrix of partial sums).

def _basis_rows(p, X, ex):
    """Kernel rows against a basis, computed once for all fits that share it and its gamma."""
    shared = ex.setdefault("basis_rows", {})
    key = (id(p["centers"]), p["gamma"])
    if key not in shared:
        shared[key] = km.rbf(X, p["centers"], p["gamma"])
    return shared[key]


def _several(p, y, X, ex):
    """Sums of several fits over the same rows, each fit's keys in a range of its own.

    A fit with a ``target`` learns to tell that label from all others.
    """
    keys, blocks = [], []
    for n, fit in enumerate(p["fits"]):
        signed = y if fit.get("target") is None else np.where(y == fit["target"], 1.0, -1.0)
        own, M = BLOCK_KERNELS[p["kind"]](fit, signed, X, ex)
        keys.append(n * p["stride"] + own + 1)
        blocks.append(np.pad(M, ((0, 0), (0, p["width"] - M.shape[1]))))
    return np.concatenate(keys), np.vstack(blocks)


def _normal_equations(p, y, X, ex):
    K = _basis_rows(p, X, ex)
    f = K @ p["beta"]
    if p.get("first_round"):
        a = np.ones_like(y)
    else:
        a = km.irwls_row_weights(y, f, p["c_param"], p.get("rate", 1.0))
    u = 1.0 - y * f
    active = a > 0
    Ka = K[active] * a[active, None]
    m = K.shape[1]
    block = np.zeros((m + 1, max(m + 1, 3)))
    block[:m, :m] = Ka.T @ K[active]
    block[:m, m] = Ka.T @ y[active]
    block[m, 0] = len(y)
    block[m, 1] = float(active.sum())
    block[m, 2] = float(np.sum(np.maximum(u, 0.0) ** 2))
    keys = np.r_[np.arange(m), -1]
    return keys, block


def _line_search(p, y, X, ex):
    K = _basis_rows(p, X, ex)
    f_old = K @ p["beta"]
    f_new = K @ p["proposal"]
    sums = [np.sum(np.maximum(1.0 - y * ((1.0 - s) * f_old + s * f_new), 0.0) ** 2)
            for s in km.LINE_SEARCH_STEPS]
    return np.array([0]), np.array([sums])


def _kmeans(p, y, X, ex):
    """Per run: count, cost and vector sum of the rows nearest to each centre.

    ``p["runs"]`` maps a run number to its centres; keys are run * stride + j.
    """
    stride = p["stride"]
    keys, blocks = [], []
    for run, C in sorted(p["runs"].items()):
        k, d = C.shape
        j, dmin = km.nearest_centres(X, C)
        out = np.zeros((k, d + 2))
        out[:, 0] = np.bincount(j, minlength=k)
        out[:, 1] = np.bincount(j, weights=dmin, minlength=k)
        out[:, 2:] = km.cluster_sums(X, j, k)
        keys.append(run * stride + np.arange(k))
        blocks.append(out)
    return np.concatenate(keys), np.vstack(blocks)


def _hinge_gradient(p, y, X, ex):
    phi = expand(p, X)
    copies = ex.get("copies")
    c = np.ones_like(y) if copies is None else copies.astype(np.float64)
    margin = y * (phi @ p["w"])
    mask = margin < 1.0
    row = np.empty(phi.shape[1] + 2)
    row[0] = c.sum()
    row[1] = float(len(y))
    row[2:] = (c[mask] * y[mask]) @ phi[mask]
    return np.array([0]), row[None, :]


def _squares(p, y, X, ex):
    """Rows and the sum of squares of each feature."""
    return np.array([0]), np.concatenate([[len(y)], np.einsum("ij,ij->j", X, X)])[None, :]


def _hinge_path(p, y, X, ex):
    """Rows, rounded hinge loss, errors and gradient at several points from w along a direction.

    The loss is a parabola within ``bend`` below margin 1, so that it has a
    gradient everywhere.  Scores are linear in the weights, so two of them per
    row give every point.
    """
    at, along, bend = y * (X @ p["w"]), y * (X @ p["direction"]), p["bend"]
    rows = []
    for step in p["steps"]:
        margin = at + step * along
        short = np.maximum(1.0 - margin, 0.0)
        loss = np.where(short < bend, short ** 2 / (2 * bend), short - bend / 2)
        slope = np.minimum(short / bend, 1.0)
        rows.append(np.concatenate([[len(y), loss.sum(), np.sum(margin <= 0)], -(slope * y) @ X]))
    return np.arange(len(rows)), np.array(rows)


def _greedy(p, y, X, ex):
    kc = km.rbf(X, p["candidates"], p["gamma"])
    first = np.sum(kc * kc, axis=0)
    B = p["basis"]
    if B.shape[0] == 0:
        resid = first
    else:
        R = km.rbf(X, B, p["gamma"]) @ p["z"] - kc
        resid = np.sum(R * R, axis=0)
    return np.array([0]), np.concatenate([first, resid])[None, :]


def _residual_products(p, y, X, ex):
    """Products of all pairs of candidates' residuals, one triangle of them.

    A candidate's residual is what the basis leaves of its kernel value to a
    row.  The row's values to the basis may come with it.
    """
    R = km.rbf(X, p["candidates"], p["gamma"])
    if p["z"].shape[0]:
        R -= (ex["kb"] if "kb" in ex else km.rbf(X, p["basis"], p["gamma"])) @ p["z"]
    return np.arange(R.shape[1]), np.triu(R.T @ R)


def _density_weighted(p, y, X, ex):
    c = ex.get("copies")
    w = np.ones(X.shape[0]) if c is None else c.astype(np.float64)
    return np.array([0]), (w @ km.rbf(X, p["candidates"], p["gamma"]))[None, :]


def _density(p, y, X, ex):
    return np.array([0]), km.rbf(X, p["candidates"], p["gamma"]).sum(axis=0)[None, :]


def _logistic_newton(p, y, X, ex):
    """Gradient and Hessian of the logistic loss at w, labels -1/+1 read as 0/1."""
    t = (y > 0).astype(np.float64)
    z = X @ p["w"]
    prob = 1.0 / (1.0 + np.exp(-z))
    d = X.shape[1]
    block = np.zeros((d + 1, max(d + 1, 2)))
    block[:d, :d] = (X * (prob * (1.0 - prob))[:, None]).T @ X
    block[:d, d] = X.T @ (prob - t)
    block[d, 0] = len(y)
    block[d, 1] = float(np.sum(np.logaddexp(0.0, -np.where(t > 0, z, -z))))
    return np.r_[np.arange(d), -1], block


BLOCK_KERNELS = {
    "several": _several,
    "logistic_newton": _logistic_newton,
    "normal_equations": _normal_equations,
    "line_search": _line_search,
    "kmeans": _kmeans,
    "hinge_gradient": _hinge_gradient,
    "hinge_path": _hinge_path,
    "squares": _squares,
    "greedy": _greedy,
    "residual_products": _residual_products,
    "density": _density,
    "density_weighted": _density_weighted,
}


PARTIALS_SCHEMA = "gid long, key int, idx array<int>, val array<double>"


def _sparse_batch(vectors) -> pa.RecordBatch:
    """(gid, key, vector) triples as one batch of indices and values of the non-zero entries.

    Vectors with few zeros are sent whole, without indices; of others the
    last entry is always sent, as it tells their length.
    """
    gids, keys, indices, values = [], [], [], []
    for gid, key, vector in vectors:
        filled = np.union1d(np.flatnonzero(vector), len(vector) - 1)
        whole = 3 * len(filled) > 2 * len(vector)
        gids.append(gid)
        keys.append(key)
        indices.append(np.zeros(0, np.int32) if whole else filled.astype(np.int32))
        values.append(vector if whole else vector[filled])
    lists = [pa.ListArray.from_arrays(pa.array(np.cumsum([0, *map(len, parts)]), pa.int32()), np.concatenate(parts))
             for parts in (indices, values)]
    return pa.RecordBatch.from_arrays([pa.array(gids, pa.int64()), pa.array(keys, pa.int32()), *lists],
                                      names=["gid", "key", "idx", "val"])


def add_partials(batches, width: int) -> dict[tuple[int, int], np.ndarray]:
    """Add up sparse partial vectors of at most ``width`` entries by (gid, key), each in its own length."""
    sums: dict[tuple[int, int], np.ndarray] = {}
    for batch in batches:
        gids, keys = (batch.column(c).to_pylist() for c in (0, 1))
        at, start = (np.concatenate([[0], np.cumsum(pc.list_value_length(batch.column(c)).to_numpy(zero_copy_only=False))])
                     .astype(int) for c in (2, 3))
        indices, values = (pc.list_flatten(batch.column(c)).to_numpy(zero_copy_only=False) for c in (2, 3))
        for i, which in enumerate(zip(gids, keys)):
            filled, vector = indices[at[i]:at[i + 1]], values[start[i]:start[i + 1]]
            if which not in sums:
                sums[which] = np.zeros(min(width, filled[-1] + 1 if len(filled) else len(vector)))
            sums[which][filled if len(filled) else slice(len(vector))] += vector
    return sums


def sum_partials(partials: DataFrame, width: int, tasks: int) -> DataFrame:
    """Add up partial vectors by (gid, key) in the cluster, whole vectors at a time.

    Partials of very many tasks are first added within slices of the tasks, so
    that no task receives more than about a thousand vectors per key.
    """
    def run(batches):
        sums = add_partials(batches, width)
        if sums:
            yield _sparse_batch((gid, key, vector) for (gid, key), vector in sums.items())

    if tasks > 1000:
        sliced = partials.withColumn("slice", F.spark_partition_id() % (tasks // 1000 + 1))
        partials = sliced.repartition("gid", "key", "slice").drop("slice").mapInArrow(run, PARTIALS_SCHEMA)
    return partials.repartition("gid", "key").mapInArrow(run, PARTIALS_SCHEMA)


def make_block_pass(bc, kind: str, width: int, extras: tuple[str, ...] = (), drawn: MiniBatch | None = None) -> Callable:
    """A mapInArrow function emitting one partial sum per (group, key) per task.

    Partials are sparse: only non-zero entries travel, as parallel index and
    value arrays, so sums over sparse rows (LIBSVM data) stay small.  With
    ``drawn``, only rows of that mini-batch count, and the kernel gets their
    ``copies``; the others are passed over before their vectors are read.
    """
    kernel = BLOCK_KERNELS[kind]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        params = bc.value
        acc: dict[int, list] = {}
        for batch in plain_batches(batches):
            if batch.num_rows == 0:
                continue
            gids = _col(batch, "gid").to_numpy(zero_copy_only=False)
            ys = _col(batch, "y").to_numpy(zero_copy_only=False).astype(np.float64)
            xs = vector_column(_col(batch, "x"))
            plain = {}
            for c in extras:
                a = _col(batch, c)
                plain[c] = ListColumn(a) if pa.types.is_list(a.type) else a.to_numpy(zero_copy_only=False)
            if drawn is not None:
                plain["copies"] = drawn.copies(gids, _col(batch, "rid").to_numpy(zero_copy_only=False))
            picked = lambda rows: rows if drawn is None else rows[plain["copies"][rows] > 0]
            for g, rows in ((g, part) for g, rows in iter_groups(gids) if g in params for part in row_chunks(xs, picked(rows))):
                X = xs.rows(rows)
                ex = {c: (a.rows(rows) if isinstance(a, ListColumn) else a[rows]) for c, a in plain.items()}
                keys, M = kernel(params[g], ys[rows], X, ex)
                if g in acc:
                    acc[g][1] += M
                else:
                    acc[g] = [keys, M.astype(np.float64, copy=True)]
        if acc:
            yield _sparse_batch((g, int(key), row) for g, (keys, M) in acc.items() for key, row in zip(keys, M))
    return run


# Driver side -----------------------------------------------------------------------------


_partitions: WeakKeyDictionary = WeakKeyDictionary()


def remember_partitions(frame: DataFrame, n: int) -> DataFrame:
    """Note how many partitions a frame was spread over, so that passes need not ask Spark."""
    _partitions[frame] = n
    return frame


def known_partitions(frame: DataFrame) -> int | None:
    return _partitions.get(frame)


def params_nbytes(params) -> int:
    """Bytes of nested parameters; an array that several fits share counts once."""
    seen: dict[int, int] = {}

    def walk(value) -> None:
        if isinstance(value, dict):
            for v in value.values():
                walk(v)
        elif isinstance(value, (list, tuple)):
            for v in value:
                walk(v)
        else:
            seen[id(value)] = value.nbytes if isinstance(value, np.ndarray) else 16

    walk(params)
    return sum(seen.values())


def waves(params: dict[int, dict], sizes: dict[int, int], max_values: int = WAVE_VALUES,
          max_bytes: int = BROADCAST_LIMIT_BYTES) -> Iterator[list[int]]:
    """Split groups so that each pass stays below the driver's and the broadcast's limit.

    ``sizes`` holds the numbers a pass returns per group.
    """
    wave, values, nbytes = [], 0, 0
    for g, p in params.items():
        own = params_nbytes(p)
        if wave and (values + sizes[g] > max_values or nbytes + own > max_bytes):
            yield wave
            wave, values, nbytes = [], 0, 0
        wave.append(g)
        values += sizes[g]
        nbytes += own
    if wave:
        yield wave


def broadcast_params(spark: SparkSession, params: dict, limit: int = BROADCAST_LIMIT_BYTES):
    """Ship per-group model parameters to every executor after checking their size."""
    size = params_nbytes(params)
    if size > limit:
        raise ValueError(
            f"model parameters of {size} bytes exceed the broadcast limit of {limit} bytes; "
            "reduce the basis size or process fewer groups per pass")
    return spark.sparkContext.broadcast(params)


def row_pass(frame: DataFrame, bc, keep: list[str], outputs: list[tuple[str, T.DataType]],
             kind: str = "score", gids: list[int] | None = None) -> DataFrame:
    """Apply a row pass to all groups or to ``gids``: ``frame`` needs gid and x plus the ``keep`` columns."""
    fields = [frame.schema[c] for c in keep]
    out_fields = [T.StructField(n, t, True) for n, t in outputs]
    schema = T.StructType(fields + out_fields)
    needed = list(dict.fromkeys(["gid", "x"] + keep))
    return pass_input(frame, needed, gids).mapInArrow(make_row_pass(bc, keep, outputs, kind), schema)


def block_sums(frame: DataFrame, bc, kind: str, width: int, n_values: int,
               extras: tuple[str, ...] = (), partitions: int | None = None,
               gids: list[int] | None = None, drawn: MiniBatch | None = None) -> dict[int, dict[int, np.ndarray]]:
    """Run a block-sum pass over all groups or ``gids`` and return {gid: {key: summed vector}} on the driver.

    ``n_values`` is the caller's bound on the numbers one partial holds; it
    is checked against the driver limit before any work starts.
    ``partitions`` is the number of tasks, by default the number a grouped
    frame was spread over.  When all per-task partials together stay under the
    raw-collect limit they are collected and added on the driver (one stage);
    otherwise, or when the number of tasks isn't known, Spark adds them by
    (gid, key) first, and the driver receives one vector each.
    """
    if n_values > DRIVER_VALUES_LIMIT:
        raise ValueError(f"a pass would return {n_values} numbers to the driver "
                         f"(limit {DRIVER_VALUES_LIMIT}); split the groups into smaller waves")
    tasks = partitions or known_partitions(frame)
    columns = ["gid", "y", "x", *extras] + ["rid"] * (drawn is not None)
    partials = pass_input(frame, columns, gids).mapInArrow(make_block_pass(bc, kind, width, extras, drawn), PARTIALS_SCHEMA)
    if tasks is None or tasks * n_values > RAW_PARTIALS_LIMIT:
        partials = sum_partials(partials, width, tasks or default_parallelism(frame.sparkSession))
    out: dict[int, dict[int, np.ndarray]] = {}
    for (gid, key), vector in add_partials(partials.toArrow().to_batches(), width).items():
        out.setdefault(gid, {})[key] = vector
    return out


def group_sums(frame: DataFrame, params: dict[int, dict], kind: str, width: int, sizes: dict[int, int],
               extras: tuple[str, ...] = (), partitions: int | None = None,
               drawn: MiniBatch | None = None) -> dict[int, dict[int, np.ndarray]]:
    """Block sums of the groups in ``params``, in as few passes as the size limits allow.

    ``sizes`` holds the numbers a pass returns per group; ``drawn`` limits a
    pass to a mini-batch of a frame with row ids (``rid``).
    """
    partitions = partitions or known_partitions(frame)
    sums: dict[int, dict[int, np.ndarray]] = {}
    for wave in waves(params, sizes):
        bc = broadcast_params(frame.sparkSession, {g: params[g] for g in wave})
        try:
            sums |= block_sums(frame, bc, kind, width, sum(sizes[g] for g in wave), extras, partitions, wave, drawn)
        finally:
            bc.unpersist()
    return sums
