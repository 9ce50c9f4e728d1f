"""Repeatable draws inside tasks: the same numbers as the column expressions give.

A pass over cached rows can so pick its own mini-batch, instead of reading one
that was stored for it.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from kernelframe.functions.columns import poisson_thresholds

# Constants of the 64-bit xxHash function.
_P1, _P2, _P3, _P4, _P5 = (np.uint64(p) for p in (
    0x9E3779B185EBCA87, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x85EBCA77C2B2AE63, 0x27D4EB2F165667C5))


def _turned(h: np.ndarray, bits: int) -> np.ndarray:
    return (h << np.uint64(bits)) | (h >> np.uint64(64 - bits))


def _mixed(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(33))) * _P2
    h = (h ^ (h >> np.uint64(29))) * _P3
    return h ^ (h >> np.uint64(32))


def _with_int(h: np.ndarray, value: int) -> np.ndarray:
    h = (h + _P5 + np.uint64(4)) ^ (np.array([value & 0xFFFFFFFF], np.uint64) * _P1)
    return _mixed(_turned(h, 23) * _P2 + _P3)


def _with_longs(h: np.ndarray, values: np.ndarray) -> np.ndarray:
    h = (h + _P5 + np.uint64(8)) ^ (_turned(values.astype(np.int64).view(np.uint64) * _P2, 31) * _P1)
    return _mixed(_turned(h, 27) * _P1 + _P4)


def uniform_numbers(seed: int, number: int, *longs: np.ndarray) -> np.ndarray:
    """What ``columns.uniform(seed, lit(number), *longs)`` gives for int ``seed`` and ``number`` and long columns."""
    h = _with_int(_with_int(np.array([42], np.uint64), seed), number)
    for values in longs:
        h = _with_longs(h, values)
    return ((h >> np.uint64(11)).astype(np.float64) + 0.5) / 2.0 ** 53


@dataclass(frozen=True)
class MiniBatch:
    """One round's mini-batch: each row a repeatable Poisson(fraction) number of times."""
    seed: int
    round: int
    fraction: float

    def copies(self, gids: np.ndarray, rids: np.ndarray) -> np.ndarray:
        if self.fraction <= 0:
            return np.zeros(len(gids), np.int64)
        u = uniform_numbers(self.seed, self.round, gids, rids)
        return np.searchsorted(poisson_thresholds(self.fraction), u, side="right")
