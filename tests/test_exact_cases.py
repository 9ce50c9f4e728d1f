"""Small exact cases worked out by hand from the formulas of each operator."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from kernelframe.functions import kernel_math as km
from kernelframe.plans.grouped import grouped_frame

XOR_X = [[0.0, 0.0], [1.0, 1.0], [0.0, 1.0], [1.0, 0.0]]
XOR_Y = [1.0, 1.0, -1.0, -1.0]


def _frame(spark, xs, ys, partitions=3):
    pdf = pd.DataFrame({"gid": [0] * len(xs), "label": ys, "features": xs, "rid": list(range(len(xs)))})
    return grouped_frame(spark.createDataFrame(pdf), "gid", rid="rid", partitions=partitions).cache()


def test_kernel_rows():
    X = np.array(XOR_X)
    assert km.rbf(X[:1], X, 1.0)[0] == pytest.approx([1, 0.135335283, 0.367879441, 0.367879441], abs=1e-8)
    assert km.rbf(X[:1], X, 0.5)[0] == pytest.approx([1, 0.367879441, 0.606530660, 0.606530660], abs=1e-8)


def test_row_weight_edge_cases():
    y = np.array([1.0, -1.0, 1.0, -1.0])
    f = np.array([1.0, -1.0, 0.999, -5.0])
    a = km.irwls_row_weights(y, f, 1000.0)
    assert list(a) == [km.MAX_ROW_WEIGHT, 0.0, km.MAX_ROW_WEIGHT, 0.0]


POINTS = [[0.0], [1.0], [1.5], [4.0]]
