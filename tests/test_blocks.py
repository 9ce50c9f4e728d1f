"""Rows kept in blocks give passes the same rows, in far fewer values."""

from __future__ import annotations

import numpy as np
import pytest

from kernelframe.functions import arrow_passes as ap
from kernelframe.functions import blocks
from kernelframe.plans.grouped import group_counts, grouped_frame, persisted


def test_blocks_hold_the_same_rows(spark, monkeypatch):
    rng = np.random.default_rng(3)
    X = {1: rng.normal(size=(3000, 2)), 2: np.where(rng.random((500, 40)) < 0.1, 1.5, 0.0)}
    rows = [(g, i, 1.0, x.tolist()) for g, xs in X.items() for i, x in enumerate(xs)]
    frame = grouped_frame(spark.createDataFrame(rows, "g long, i long, label double, features array<double>"), "g", rid="i",
                          partitions=2)
    params = {g: {"candidates": xs[:3], "gamma": 0.3} for g, xs in X.items()}
    plain = ap.group_sums(frame, params, "density", 3, dict.fromkeys(X, 3))
    with persisted(frame) as kept:
        assert blocks.pass_input(kept, ["gid", "y", "x"]).count() == 4
        assert group_counts(kept) == {1: 3000, 2: 500}
        assert sorted(kept.collect()) == sorted(frame.collect())
        sums = ap.group_sums(kept, params, "density", 3, dict.fromkeys(X, 3))
        assert all(sums[g][0] == pytest.approx(plain[g][0], rel=1e-12) for g in X)
        assert set(ap.group_sums(kept, {2: params[2]}, "density", 3, {2: 3})) == {2}
