"""Positions of points along a Hilbert curve."""

from __future__ import annotations

import numpy as np


def hilbert_keys(points: np.ndarray, bits: int) -> np.ndarray:
    """Place of each point (rows of unsigned integers below 2**bits) on the
    Hilbert curve through their grid, as one integer.

    Works from the coarsest level down. In each cell the curve is the whole
    curve, reflected and with axes exchanged: undoing that for the finer bits
    leaves coordinates whose interleaved bits are the Gray code of the place.
    Needs dimensions times bits to be at most 63.
    """
    at = points.astype(np.int64).T.copy()
    dimensions = len(at)
    for level in range(bits - 1, 0, -1):
        finer = (1 << level) - 1
        for axis in range(dimensions):
            upper = (at[axis] >> level & 1).astype(bool)
            exchange = np.where(upper, 0, (at[0] ^ at[axis]) & finer)
            at[0] ^= np.where(upper, finer, exchange)
            at[axis] ^= exchange
    key = np.zeros(len(points), np.int64)
    parity = np.zeros(len(points), np.int64)
    for level in range(bits - 1, -1, -1):
        for axis in range(dimensions):
            parity ^= at[axis] >> level & 1
            key = key << 1 | parity
    return key
