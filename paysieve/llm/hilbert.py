"""Keys of points along a Hilbert curve, computed for many points at once."""

from __future__ import annotations

import numpy as np


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Place of each row of ``cells`` (integers below 2**bits) on the curve through their grid.

    Neighbours on the curve are neighbours in the grid.  Coordinates are turned
    level by level, from the coarsest bit down, so that each part of the curve
    starts where the one before it ends.
    """
    x = cells.astype(np.uint64).T.copy()
    size = len(x)
    for level in range(bits - 1, 0, -1):
        low = np.uint64((1 << level) - 1)
        for i in range(size):
            inverted = (x[i] >> np.uint64(level)) & np.uint64(1) == 1
            swap = np.where(inverted, np.uint64(0), (x[0] ^ x[i]) & low)
            x[0] ^= np.where(inverted, low, swap)
            x[i] ^= swap
    for i in range(1, size):
        x[i] ^= x[i - 1]
    turn = np.zeros_like(x[0])
    for level in range(bits - 1, 0, -1):
        turn ^= np.where((x[-1] >> np.uint64(level)) & np.uint64(1) == 1, np.uint64((1 << level) - 1), np.uint64(0))
    x ^= turn
    key = np.zeros_like(x[0])
    for level in range(bits - 1, -1, -1):
        for i in range(size):
            key = key << np.uint64(1) | (x[i] >> np.uint64(level)) & np.uint64(1)
    return key
