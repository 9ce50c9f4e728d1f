"""Exact nearest neighbours by cosine, found through quantised block products."""

from __future__ import annotations

import heapq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kernelframe.llm.common import Scratch
from kernelframe.sources.tables import read_table

# Vectors per block on either side of a product.
BLOCK = 2048
# Most numbers of query blocks that travel to the tasks at once.
QUERY_VALUES = 4_000_000

BLOCK_SCHEMA = "width int, ids binary, vectors binary, codes binary, scales binary, slack binary"


def pack_blocks(vectors: DataFrame, block: int = BLOCK) -> DataFrame:
    """Gather (id, vector) rows into blocks of equal width with their 8-bit codes.

    A vector u of length one is coded as whole numbers q in -127..127 with a
    scale s; ``slack`` is the length of the rest u - s*q.
    """
    def emit(width, rows):
        ids = np.array([r[0] for r in rows], dtype=np.int64)
        x = np.array([r[1] for r in rows], dtype=np.float64)
        unit = _unit(x)
        scale = np.abs(unit).max(axis=1) / 127
        codes = np.rint(unit / scale[:, None]).astype(np.int8)
        slack = np.linalg.norm(unit - codes * scale[:, None], axis=1)
        parts = [np.int32(width), ids.tobytes(), x.tobytes(), codes.tobytes(), scale.tobytes(), slack.tobytes()]
        return pa.RecordBatch.from_arrays(
            [pa.array([parts[0]], pa.int32()), *(pa.array([p], pa.binary()) for p in parts[1:])],
            ["width", "ids", "vectors", "codes", "scales", "slack"])

    def run(batches):
        waiting: dict[int, list] = {}
        for batch in batches:
            for row in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                rows = waiting.setdefault(len(row[1]), [])
                rows.append(row)
                if len(rows) == block:
                    yield emit(len(row[1]), waiting.pop(len(row[1])))
        for width, rows in waiting.items():
            yield emit(width, rows)

    return vectors.mapInArrow(run, BLOCK_SCHEMA)


def _unit(x: np.ndarray) -> np.ndarray:
    """Rows scaled to length one; dividing by the largest entry first avoids overflow."""
    x = x / np.abs(x).max(axis=1, keepdims=True)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def _recompute(survives: np.ndarray, q_unit: np.ndarray, unit: np.ndarray, ids: np.ndarray, k: int):
    """(query, cosine, id) of each query's k best ids among its surviving pairs, one query at a time.

    Where very many vectors are equal, all of them survive; then only one
    query's pairs are in memory, and the smaller ids win.
    """
    for i in np.flatnonzero(survives.any(axis=1)).tolist():
        pos = np.flatnonzero(survives[i])
        scores = (unit[pos] * q_unit[i]).sum(axis=1)
        taken = set()
        for j in np.lexsort((ids[pos], -scores)).tolist():
            vec = int(ids[pos[j]])
            if vec not in taken:
                taken.add(vec)
                yield i, float(scores[j]), vec
            if len(taken) == k:
                break


def _search(batches, k: int):
    """Keep, per query, the k best ids of all tiles a task sees, and return them at its end.

    The product of two blocks of codes gives each cosine up to the sum of the
    two slacks and their product.  Only pairs that could still enter a
    query's k best within that error are computed again from the vectors.
    """
    best: dict[tuple, list] = {}
    for batch in batches:
        for row in batch.to_pylist():
            side = lambda p: (np.frombuffer(row[f"{p}ids"], np.int64),
                              *(np.frombuffer(row[p + c], t).reshape(-1, row["width"]) for c, t in
                                (("vectors", np.float64), ("codes", np.int8))),
                              *(np.frombuffer(row[p + c], np.float64) for c in ("scales", "slack")))
            ids, x, codes, scales, slack = side("")
            q_ids, q_x, q_codes, q_scales, q_slack = side("q_")
            unit, q_unit = _unit(x), _unit(q_x)
            # Products of 8-bit codes are whole numbers that float32 holds exactly up to 1,040 entries.
            exact = np.float32 if row["width"] <= 1040 else np.float64
            near = (q_codes.astype(exact) @ codes.astype(exact).T) * q_scales[:, None] * scales
            error = q_slack[:, None] + slack + q_slack[:, None] * slack + 1e-9
            near[q_ids[:, None] == ids] = -np.inf
            lower = near - error
            # Copies of a row count once, at their best, or they would crowd out its neighbours.
            order = np.argsort(ids, kind="stable")
            firsts = np.flatnonzero(np.diff(ids[order], prepend=ids[order[0]] - 1))
            if len(firsts) < len(ids):
                lower = np.maximum.reduceat(lower[:, order], firsts, axis=1)
            floor = np.partition(lower, -k, axis=1)[:, -k] if len(firsts) > k else np.full(len(q_ids), -np.inf)
            heaps = [best.setdefault((int(q), row["width"]), []) for q in q_ids]
            known = np.array([heap[0][0] if len(heap) == k else -np.inf for heap in heaps])
            survives = (near + error >= np.maximum(floor, known)[:, None]) & np.isfinite(near)
            for i, score, vec in _recompute(survives, q_unit, unit, ids, k):
                heap, entry = heaps[i], (score, -vec)
                if len(heap) == k and entry <= heap[0]:
                    continue
                copy = next((n for n, (_, other) in enumerate(heap) if other == -vec), None)
                if copy is not None:
                    heap[copy] = max(heap[copy], entry)
                    heapq.heapify(heap)
                elif len(heap) < k:
                    heapq.heappush(heap, entry)
                else:
                    heapq.heapreplace(heap, entry)
    rows = [(q, -vec, score) for (q, _), heap in best.items() for score, vec in heap]
    yield pa.RecordBatch.from_arrays(
        [pa.array([r[0] for r in rows], pa.int64()), pa.array([r[1] for r in rows], pa.int64()),
         pa.array([r[2] for r in rows], pa.float64())], ["query_id", "vec_id", "score"])


def usable(vector: Column) -> Column:
    """A vector that has a direction: no null or non-finite entry, and not all zero."""
    odd = lambda v: v.isNull() | F.isnan(v) | (F.abs(v) == float("inf"))
    return F.coalesce(~F.exists(vector, odd) & F.exists(vector, lambda v: v != 0), F.lit(False))


def nearest_vectors(vectors: DataFrame, is_query: Column, k: int = 5, id_col: str = "vec_id",
                    vector_col: str = "embedding", block: int = BLOCK, query_values: int = QUERY_VALUES) -> DataFrame:
    """The k rows with the largest cosine to each query, all other rows being candidates.

    Returns (query_id, rank, vec_id, score), nearest first, ties to the
    smaller id; the result is exact.  Rows whose vector is null, zero or
    holds null or non-finite entries, or whose id is null, take no part.
    Vectors are compared with those of the same width.  A row is no candidate
    for a query with its id; repeated rows are found once, at their best score.

    Queries are packed into blocks and travel to the candidates in waves of
    bounded size; each task keeps k rows per query of the wave.
    """
    scratch = Scratch(vectors.sparkSession, "nearest")
    rows = vectors.where(usable(F.col(vector_col)) & F.col(id_col).isNotNull())
    narrow = [F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("v")]
    asked = pack_blocks(rows.where(is_query).select(*narrow).dropDuplicates(["id"]), block)
    asked = scratch.save(asked.withColumn("nth", F.monotonically_increasing_id()), "queries")
    waves, size = [[]], 0
    for nth, values in asked.select("nth", (F.length("vectors") / 8).alias("n")).orderBy("nth").collect():
        if waves[-1] and size + values > query_values:
            waves.append([])
            size = 0
        waves[-1].append(nth)
        size += values

    candidates = pack_blocks(rows.select(*narrow), block)
    if len(waves) > 1:
        candidates = scratch.save(candidates, "candidates")
    found = []
    for i, wave in enumerate(waves):
        if not wave:
            return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
        part = asked.where(F.col("nth").between(wave[0], wave[-1])).drop("nth")
        part = part.select("width", *[F.col(c).alias(f"q_{c}") for c in part.columns if c != "width"])
        tiles = candidates.join(F.broadcast(part), "width")
        near = tiles.mapInArrow(lambda batches: _search(batches, k), "query_id long, vec_id long, score double")
        found.append(scratch.save(near, f"found-{i}") if len(waves) > 1 else near)
    everything = found[0]
    for more in found[1:]:
        everything = everything.unionByName(more)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return everything.groupBy("query_id", "vec_id").agg(F.max("score").alias("score")).withColumn("rank", F.row_number().over(order)).where(
        F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five nearest rows of every fiftieth embedding, searched among all."""
    return nearest_vectors(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % 50 == 0)
