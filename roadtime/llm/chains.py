"""Dynamic programming over many sequences at once.

Sequences lie one after another in flat arrays; ``row_ends`` says where each
ends. A step handles one position of every sequence that is long enough. Viterbi
decoding cuts long sequences into pieces that are handled at once, too.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np


def steps(row_ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts of the non-empty sequences, longest first, and how many of them
    are longer than t for each t."""
    size = np.diff(row_ends, prepend=0)
    order = np.argsort(-size, kind="stable")
    order = order[:np.count_nonzero(size)]
    return (row_ends - size)[order], np.searchsorted(-size[order], -np.arange(size.max(initial=0)), side="left")


def forward(starts: np.ndarray, active: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """(number of sequences that go on, their positions) from first to last."""
    for t, n in enumerate(active.tolist()):
        yield n, starts[:n] + t


def _step(total: np.ndarray, scores: np.ndarray, switch_penalty: float) -> np.ndarray:
    return np.maximum(total, total.max(-1, keepdims=True) - switch_penalty) + scores


def viterbi(scores: np.ndarray, row_ends: np.ndarray, switch_penalty: float, piece: int = 1024) -> np.ndarray:
    """Best label of every position when each change of label costs the penalty.

    The number of steps depends on ``piece``, not on the longest sequence: best
    scores from every label before a piece to every label at its end say with what
    totals the next piece begins, and tracing back from every label at its end says
    how the piece before must end.
    """
    kinds, size = scores.shape[1], np.diff(row_ends, prepend=0)
    pieces = -(-size // piece)
    nth = np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces)
    begin = np.repeat(row_ends - size, pieces) + nth * piece
    ends = np.append(begin[1:], len(scores))[:len(begin)]
    later = np.flatnonzero(nth)

    across = np.broadcast_to(np.where(np.eye(kinds, dtype=bool), 0, -np.inf), (len(later), kinds, kinds))
    for t in range(piece if len(later) else 0):
        across = _step(across, scores[begin[later - 1] + t][:, None], switch_penalty)
    entering = np.zeros((len(begin), kinds))
    for k, p in enumerate(later.tolist()):
        total = (entering[p - 1][:, None] + across[k]).max(0)
        entering[p] = total - total.max()

    starts, active = steps(ends)
    order = np.searchsorted(ends, starts, side="right")
    total = entering[order]
    stays = np.zeros(scores.shape, bool)
    best_before, labels = np.zeros(len(scores), np.int16), np.zeros(len(scores), np.int16)
    last = np.zeros(len(begin), np.int16)
    for n, at in forward(starts, active):
        total = total[:n]
        stays[at], best_before[at] = total >= total.max(1, keepdims=True) - switch_penalty, total.argmax(1)
        total = _step(total, scores[at], switch_penalty)
        last[order[:n]] = total.argmax(1)

    before = np.tile(np.arange(kinds, dtype=np.int16), (len(later), 1))
    for t in range(piece - 1 if len(later) else -1, -1, -1):
        going = np.flatnonzero(begin[later] + t < ends[later])
        at, label = begin[later[going]] + t, before[going]
        before[going] = np.where(stays[at[:, None], label], label, best_before[at][:, None])
    for k in range(len(later) - 1, -1, -1):
        last[later[k] - 1] = before[k, last[later[k]]]

    final = last[order]
    for t in range(len(active) - 1, -1, -1):
        n = active[t]
        at, label = starts[:n] + t, final[:n]
        labels[at] = label
        final[:n] = np.where(stays[at, label], label, best_before[at])
    return labels
