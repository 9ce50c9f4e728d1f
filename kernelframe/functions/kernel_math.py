"""Dense NumPy algebra used inside Spark tasks and on model-sized driver data.

Nothing here touches Spark; these are the per-batch and per-model building
blocks the Arrow passes call.
"""

from __future__ import annotations

import numpy as np

# Ridge added to the basis kernel matrix in the IRWLS regulariser K_C.
BASIS_RIDGE = 1e-6
# Ridge added to the current-basis kernel matrix in sparse greedy selection.
GREEDY_RIDGE = 1e-5
# Constant from which z'k is subtracted in the sparse greedy score.
GREEDY_ETA_BASE = 1.00001
# Largest IRWLS row weight.
MAX_ROW_WEIGHT = 1e5
# The seven IRWLS line-search steps, smallest first.
LINE_SEARCH_STEPS = (1 / 64, 1 / 32, 1 / 16, 1 / 8, 1 / 4, 1 / 2, 1.0)


def sq_distances(X: np.ndarray, C: np.ndarray) -> np.ndarray:
    """Squared Euclidean distances between the rows of X and of C.

    Both sides are first centred on the mean of C, which keeps the expansion
    ||x||^2 + ||c||^2 - 2 x.c accurate far from the origin; rounding below
    zero is clamped.  The n x m result is built in place.
    """
    if C.shape[0] == 0:
        return np.zeros((X.shape[0], 0))
    mu = C.mean(axis=0)
    Xc = X - mu
    Cc = C - mu
    d2 = Xc @ Cc.T
    d2 *= -2.0
    d2 += np.einsum("ij,ij->i", Xc, Xc)[:, None]
    d2 += np.einsum("ij,ij->i", Cc, Cc)[None, :]
    np.maximum(d2, 0.0, out=d2)
    return d2


def rbf(X: np.ndarray, C: np.ndarray, gamma: float) -> np.ndarray:
    """Gaussian kernel values exp(-gamma * ||x - c||^2), one row per row of X."""
    K = sq_distances(X, C)
    K *= -gamma
    np.exp(K, out=K)
    return K


def nearest_centres(X: np.ndarray, C: np.ndarray):
    """Index of the nearest centre (ties to the lower index) and its squared distance.

    The argmin only needs ||c||^2 - 2 x.c; ||x||^2 is added back for the
    distance of the winner alone.
    """
    mu = C.mean(axis=0)
    Xc = X - mu
    Cc = C - mu
    S = Xc @ Cc.T
    S *= -2.0
    S += np.einsum("ij,ij->i", Cc, Cc)[None, :]
    j = np.argmin(S, axis=1)
    dmin = S[np.arange(len(j)), j] + np.einsum("ij,ij->i", Xc, Xc)
    np.maximum(dmin, 0.0, out=dmin)
    return j, dmin


def cluster_sums(X: np.ndarray, j: np.ndarray, k: int) -> np.ndarray:
    """Per-cluster vector sums of the rows of X assigned to clusters ``j``."""
    n, d = X.shape
    if d <= 32:
        return np.stack([np.bincount(j, weights=X[:, c], minlength=k) for c in range(d)], axis=1) \
            if n else np.zeros((k, d))
    out = np.zeros((k, d))
    if n:
        order = np.argsort(j, kind="stable")
        js = j[order]
        starts = np.r_[0, np.flatnonzero(js[1:] != js[:-1]) + 1]
        out[js[starts]] = np.add.reduceat(X[order], starts, axis=0)
    return out


def basis_regulariser(C: np.ndarray, gamma: float, ridge: float = BASIS_RIDGE) -> np.ndarray:
    """K_C = K(C, C) + ridge * I, the penalty matrix of the IRWLS cost."""
    K = rbf(C, C, gamma)
    np.fill_diagonal(K, 1.0)
    return K + ridge * np.eye(C.shape[0])


def irwls_row_weights(y: np.ndarray, f: np.ndarray, c_param: float, rate: float = 1.0) -> np.ndarray:
    """Re-weighting factors of an IRWLS round after the first.

    a = min(C / (rate * u), 1e5) for slack u = 1 - y f > 0.  At u = 0 exactly
    the division gives +inf for y = +1 (capped at 1e5) and -inf for y = -1
    (dropped), so those two cases are explicit here; rows with u < 0 get 0.
    """
    u = 1.0 - y * f
    a = np.zeros_like(u)
    pos = u > 0
    with np.errstate(divide="ignore", over="ignore"):
        a[pos] = np.minimum(c_param / (rate * u[pos]), MAX_ROW_WEIGHT)
    a[(u == 0) & (y > 0)] = MAX_ROW_WEIGHT
    return a


def solve_normal_equations(K1: np.ndarray, K2: np.ndarray, KC: np.ndarray) -> np.ndarray:
    """Solve (K1 + K_C) b = K2; all-zero equations give b = 0."""
    if not np.any(K1) and not np.any(K2):
        return np.zeros(K2.shape[0])
    A = K1 + KC
    try:
        return np.linalg.solve(A, K2)
    except np.linalg.LinAlgError:
        return np.linalg.lstsq(A, K2, rcond=None)[0]


def penalty(beta: np.ndarray, KC: np.ndarray) -> float:
    """0.5 * beta' K_C beta."""
    return float(0.5 * beta @ KC @ beta)


def greedy_projection(B: np.ndarray, cand: np.ndarray, gamma: float):
    """z = (K_BB + 1e-5 I)^-1 k_Bc and eta = 1.00001 - z'k_Bc for each candidate.

    Returns Z (b x q) and eta (q,).  With an empty basis Z is empty and eta 1.
    """
    if B.shape[0] == 0:
        return np.zeros((0, cand.shape[0])), np.ones(cand.shape[0])
    KBB = rbf(B, B, gamma)
    np.fill_diagonal(KBB, 1.0)
    KBB += GREEDY_RIDGE * np.eye(B.shape[0])
    KBc = rbf(B, cand, gamma)
    Z = np.linalg.solve(KBB, KBc)
    eta = GREEDY_ETA_BASE - np.einsum("ij,ij->j", Z, KBc)
    return Z, eta
