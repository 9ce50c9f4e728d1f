"""Column expressions shared by the readers, samplers and operators.

Everything here compiles to built-in Spark expressions, so it runs inside
the JVM and inside whole-stage code generation where Spark supports it.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number: optional sign, digits with an optional decimal
# point, optional exponent.
NUMBER_PATTERN = r"[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?"
# The same, or nan / inf in any case.
NUMBER_OR_SPECIAL_PATTERN = r"(" + NUMBER_PATTERN + r"|[+-]?([nN][aA][nN]|[iI][nN][fF]))"

SIGNED = "signed"
ZERO_ONE = "zero_one"
MULTICLASS = "multiclass"


def split_from_path(file_name: Column) -> Column:
    """The folder that holds a file: ``NAME/train/part.svm`` gives ``train``."""
    return F.element_at(F.split(file_name, "/"), -2)


def trim_all(col: Column) -> Column:
    """Remove leading and trailing white space, tabs and carriage returns."""
    return F.regexp_replace(col, r"^[\s]+|[\s]+$", "")


def normalized_split(col: Column) -> Column:
    """Split names as written by careless producers: trimmed and lower-cased."""
    return F.lower(F.trim(col))


def uniform(seed: int, *cols) -> Column:
    """A repeatable uniform number in (0, 1) from a seed and row identity.

    The value depends only on the seed and the given columns, never on how
    the rows are partitioned, so samples can be replayed exactly.
    """
    h = F.xxhash64(F.lit(int(seed)), *cols)
    return (F.shiftrightunsigned(h, 11).cast("double") + F.lit(0.5)) / F.lit(float(2 ** 53))


def poisson_thresholds(mean: float) -> list[float]:
    """Cumulative Poisson(mean) probabilities P(X <= k) for k = 0, 1, ...

    Tabulated until the next term no longer changes the sum in double
    precision, so draws are exact to rounding.
    """
    p = math.exp(-mean)
    cdf = p
    out = [cdf]
    k = 0
    while k < 100_000:
        k += 1
        p *= mean / k
        nxt = cdf + p
        if nxt == cdf or (k > mean and p < 1e-18):
            break
        cdf = nxt
        out.append(cdf)
    return out


def poisson_count(u: Column, mean: float) -> Column:
    """Poisson(mean) draw from a uniform column ``u`` by inverting the CDF.

    Pass ``u`` as a column reference: it is compared once per tabulated value.
    """
    if mean <= 0:
        return F.lit(0)
    cdf = poisson_thresholds(mean)
    expr = None
    for k, c in enumerate(cdf):
        cond = u < F.lit(c)
        expr = F.when(cond, F.lit(k)) if expr is None else expr.when(cond, F.lit(k))
    return expr.otherwise(F.lit(len(cdf))).cast("int")


def label_in_scheme(label: Column, scheme: Column) -> Column:
    """True when a numeric label is one the dataset's label scheme allows."""
    return (F.when(scheme == SIGNED, label.isin(-1.0, 1.0))
            .when(scheme == ZERO_ONE, label.isin(0.0, 1.0))
            .when(scheme == MULTICLASS,
                  (label >= 0) & (label <= 9) & (label == F.floor(label)))
            .otherwise(F.lit(False)))


def signed_label(label: Column, scheme: Column, threshold: Column | None = None) -> Column:
    """Map a valid label of any scheme to -1/+1."""
    thr = threshold if threshold is not None else F.lit(5.0)
    return (F.when(scheme == ZERO_ONE, F.when(label == 1.0, 1.0).otherwise(-1.0))
            .when(scheme == MULTICLASS, F.when(label >= thr, 1.0).otherwise(-1.0))
            .otherwise(label))


def all_finite(vec: Column) -> Column:
    """True when no entry of an array<double> is NaN or infinite."""
    return F.forall(vec, lambda v: ~F.isnan(v) & (F.abs(v) < F.lit(float("inf"))))


def dot(a: Column, b: Column) -> Column:
    """Inner product of two equal-length array<double> columns."""
    return F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0.0), lambda s, v: s + v)


def sqdist(a: Column, b: Column) -> Column:
    """Squared Euclidean distance of two equal-length array<double> columns."""
    return F.aggregate(F.zip_with(a, b, lambda x, y: (x - y) * (x - y)), F.lit(0.0),
                       lambda s, v: s + v)


def rbf(a: Column, b: Column, gamma: Column) -> Column:
    """Gaussian kernel exp(-gamma * ||a - b||^2) between two vector columns."""
    return F.exp(-gamma * sqdist(a, b))
