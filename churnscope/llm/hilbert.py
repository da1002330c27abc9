"""Positions of points along a Hilbert curve."""

from __future__ import annotations

import numpy as np


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Rank of each row of ``cells`` (integers below ``2**bits``) along the curve.

    The curve visits every cell of the grid and each step leads to an
    adjacent cell, so rows close in rank are close in space. Keys take
    columns x bits bits, at most 63.
    """
    axes = [cells[:, i].astype(np.uint64) for i in range(cells.shape[1])]
    one = np.uint64(1)
    # From the coarsest bit on, undo the turns and reflections of the sub-cube that a point lies in.
    for level in range(bits - 1, 0, -1):
        bit, below = one << np.uint64(level), (one << np.uint64(level)) - one
        for i, axis in enumerate(axes):
            inside = (axis & bit) != 0
            swap = np.where(inside, np.uint64(0), (axes[0] ^ axis) & below)
            axes[0] = np.where(inside, axes[0] ^ below, axes[0] ^ swap)
            if i:
                axes[i] = axis ^ swap
    # The remaining bits are a Gray code across the axes.
    for i in range(1, len(axes)):
        axes[i] = axes[i] ^ axes[i - 1]
    flips = np.zeros(len(cells), np.uint64)
    for level in range(bits - 1, 0, -1):
        flips ^= np.where((axes[-1] >> np.uint64(level)) & one, (one << np.uint64(level)) - one, np.uint64(0))
    key = np.zeros(len(cells), np.uint64)
    for level in range(bits - 1, -1, -1):
        for axis in axes:
            key = (key << one) | (((axis ^ flips) >> np.uint64(level)) & one)
    return key.view(np.int64)
