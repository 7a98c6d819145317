"""Hashing of vectors to cells of the E8 lattice.

The lattice packs points in eight dimensions as densely as can be, so that its
cells are rounder than cubes: near points fall into one cell more often than in
a grid of cubes with as many cells.
"""

from __future__ import annotations

import numpy as np

from roadtime.llm.text import mixed


def _even(points: np.ndarray) -> np.ndarray:
    """The nearest points whose coordinates are whole and add up to an even number."""
    whole = np.rint(points)
    odd = whole.sum(-1, keepdims=True) % 2
    off = points - whole
    worst = np.abs(off).argmax(-1)[..., None]
    step = np.where(np.take_along_axis(off, worst, -1) >= 0, 1.0, -1.0)
    np.put_along_axis(whole, worst, np.take_along_axis(whole, worst, -1) + odd * step, -1)
    return whole


def nearest_and_next(points: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The nearest lattice point, a neighbour of it on the other side, and how
    much further away that is (as a difference of squares)."""
    whole, half = _even(points), _even(points - 0.5) + 0.5
    gap = ((points - half) ** 2).sum(-1) - ((points - whole) ** 2).sum(-1)
    first = (gap >= 0)[..., None]
    return np.where(first, whole, half), np.where(first, half, whole), np.abs(gap)


def lattice_cells(units: np.ndarray, tables: int, blocks: int, width: float, seed: int) -> np.ndarray:
    """(rows, tables, 2) cells of unit vectors: their own and the likeliest neighbouring one.

    Every table projects to ``blocks`` times eight random directions. A cell is
    one lattice point a block. The neighbouring cell differs in the block
    whose second choice is hardly further away than its first.
    """
    random, size, rows = np.random.default_rng(seed), units.shape[1], np.arange(len(units))
    salts = random.integers(1, 2**63, (tables, blocks * 8), dtype=np.uint64) | np.uint64(1)
    cells = np.empty((len(units), tables, 2), np.int64)
    for table in range(tables):
        # Directions are orthogonal as far as the vectors have room for it.
        directions = np.hstack([np.linalg.qr(random.normal(size=(size, min(size, blocks * 8))))[0] for _ in range(-(-blocks * 8 // size))])[:, :blocks * 8]
        own, other, gap = nearest_and_next((units @ directions / width).reshape(-1, blocks, 8))
        probe, closest = own.copy(), gap.argmin(1)
        probe[rows, closest] = other[rows, closest]
        for kind, points in enumerate((own, probe)):
            # Twice a lattice point is whole. The odd salts add the coordinates up to one number.
            whole = (2 * points).astype(np.int64).astype(np.uint64).reshape(len(units), -1)
            cells[:, table, kind] = mixed((mixed(whole + salts[table]) * salts[table]).sum(1)).view(np.int64)
    return cells
