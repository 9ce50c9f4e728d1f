from __future__ import annotations

import math
import tracemalloc

import numpy as np
import pytest
from pyspark.sql import functions as F

from kernelframe.llm.nearest_vectors import _recompute, nearest_vectors

SCHEMA = "vec_id long, embedding array<float>"


def brute_force(rows, is_query, k=5):
    valid = {i: np.array(v, dtype=np.float64) for i, v in rows
             if i is not None and v and None not in v and np.isfinite(v).all() and np.any(np.array(v) != 0)}
    out = {}
    for q in filter(is_query, valid):
        near = sorted((-float(valid[q] @ v / math.sqrt((valid[q] @ valid[q]) * (v @ v))), i)
                      for i, v in valid.items() if i != q and len(v) == len(valid[q]))
        out[q] = near[:k]
    return out


@pytest.mark.parametrize("options", [{}, {"block": 64, "query_values": 700}])
def test_matches_brute_force(spark, options):
    rng = np.random.default_rng(3)
    centres = rng.standard_normal((20, 12))
    rows = [(i, (centres[i % 20] + 0.3 * rng.standard_normal(12)).astype(np.float32).tolist()) for i in range(1000)]
    rows += [(1001, None), (1010, []), (1020, [0.0] * 12), (1030, [math.nan] * 12), (1040, [math.inf] + [1.0] * 11),
             (1050, [None] + [1.0] * 11), (1060, [1.0, 2.0]), (1061, [2.0, 1.0]), (1070, [1.0, 2.0, 3.0]), (None, [1.0] * 12)]
    got = nearest_vectors(spark.createDataFrame(rows, SCHEMA).repartition(5), F.col("vec_id") % 10 == 0, **options)
    found: dict = {}
    for r in got.orderBy("query_id", "rank").collect():
        found.setdefault(r["query_id"], []).append((r["rank"], r["vec_id"], r["score"]))
    want = {q: near for q, near in brute_force(rows, lambda i: i % 10 == 0).items() if near}
    assert found.keys() == want.keys()
    for q, near in want.items():
        assert [(rank, vec) for rank, vec, _ in found[q]] == [(n + 1, i) for n, (_, i) in enumerate(near)]
        assert [score for *_, score in found[q]] == pytest.approx([-s for s, _ in near], abs=1e-12)


def test_ties_go_to_the_smaller_id(spark):
    rows = [(i, [1.0, 2.0, 4.0]) for i in range(40)] + [(3, [1.0, 2.0, 4.0])]
    got = nearest_vectors(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") == 2).orderBy("rank").collect()
    assert [r["vec_id"] for r in got] == [0, 1, 3, 4, 5]


@pytest.mark.parametrize("block", [4, 2048])
def test_copies_leave_room_for_other_neighbours(spark, block):
    rows = [(0, [1.0, 0.0])] + [(1, [1.0, 0.01])] * 7 + [(i, [1.0, i / 10]) for i in range(2, 9)]
    rows += [(8, [1.0, 0.05])] * 6  # one id with two vectors counts at the nearer one
    got = nearest_vectors(spark.createDataFrame(rows, SCHEMA).coalesce(1), F.col("vec_id") == 0, block=block)
    assert [r["vec_id"] for r in got.orderBy("rank").collect()] == [1, 8, 2, 3, 4]


def test_equal_vectors_take_bounded_memory():
    """A tile in which every pair ties is compared one query at a time."""
    n = 2048
    unit, ids = np.full((n, 64), 0.125), np.arange(n)[::-1].copy()
    tracemalloc.start()
    found = list(_recompute(np.ones((n, n), bool), unit, unit, ids, 5))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 64 << 20 and len(found) == 5 * n
    assert [vec for _, _, vec in found[:5]] == [0, 1, 2, 3, 4]


def test_empty_tables_and_clashing_columns(spark):
    assert nearest_vectors(spark.createDataFrame([], SCHEMA), F.lit(True)).count() == 0
    rows = spark.createDataFrame([(1, [1.0], 5, 6), (2, [2.0], 5, 6)], SCHEMA + ", width int, id int")
    assert nearest_vectors(rows, F.lit(False)).count() == 0
    assert {(r["query_id"], r["vec_id"]) for r in nearest_vectors(rows, F.lit(True)).collect()} == {(1, 2), (2, 1)}
