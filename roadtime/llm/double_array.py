"""Tries in two arrays, walked from many text positions at once.

Children of a node lie at the node's base plus their symbol; a second array
names the parent of every place, so that a step is one look at each array. Words
have too many values to be symbols. Each is two symbols: the high and the low
half of its number's bits.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

#: Nodes with this many children get a stretch of places for all symbols.
WIDE = 32


def _bases(parent: np.ndarray, symbol: np.ndarray, symbols: int) -> tuple[np.ndarray, int]:
    """A base for every node such that no two children share a place.

    Wide nodes come first, side by side. The others try random bases in what is
    left, all at once and those with most children first, until each fits.
    """
    children = np.bincount(parent)
    bases = np.zeros(len(children), np.int64)
    wide = np.flatnonzero(children >= WIDE)
    bases[wide] = 1 + np.arange(len(wide)) * symbols
    size = len(wide) * symbols + 3 * len(parent) + symbols + 1
    taken, claimed = np.zeros(size + symbols, bool), np.zeros(size + symbols, np.int64)
    from_wide = children[parent] >= WIDE
    taken[bases[parent[from_wide]] + symbol[from_wide]] = True
    random = np.random.default_rng(1)
    for least in (16, 8, 4, 2, 1):
        open_edges = np.flatnonzero((children[parent] >= least) & (children[parent] < min(2 * least, WIDE)))
        while len(open_edges):
            nodes, node = np.unique(parent[open_edges], return_inverse=True)
            tried = random.integers(1, size, len(nodes))
            place = tried[node] + symbol[open_edges]
            claimed[place] = node
            fits = np.bincount(node, taken[place] | (claimed[place] != node), len(nodes)) == 0
            bases[nodes[fits]] = tried[fits]
            taken[place[fits[node]]] = True
            open_edges = open_edges[~fits[node]]
    return bases, size + symbols


@dataclass
class DoubleArrayTrie:
    """Phrases of equally many word numbers; ``phrase`` is the row that ends at a place, or -1."""

    base: np.ndarray
    parent: np.ndarray
    phrase: np.ndarray
    bits: int
    words: int

    @classmethod
    def build(cls, phrases: np.ndarray) -> DoubleArrayTrie:
        """``phrases`` has one phrase a row, all different, in ascending order."""
        count, words = phrases.shape
        bits = (int(phrases.max(initial=1)).bit_length() + 1) // 2
        symbols = np.stack([phrases >> bits, phrases & (1 << bits) - 1], axis=2).reshape(count, 2 * words)
        new = np.zeros(count, bool)
        new[:1] = True
        above, nodes, parents, labels = np.zeros(count, np.int64), 1, [], []
        for column in symbols.T:
            new[1:] |= column[1:] != column[:-1]
            parents.append(above[new])
            labels.append(column[new])
            above = nodes + np.cumsum(new) - 1
            nodes += int(new.sum())
        parent, label = np.concatenate(parents), np.concatenate(labels)
        bases, size = _bases(parent, label, 1 << bits)
        place = np.concatenate([[0], bases[parent] + label])
        trie = cls(np.zeros(size, np.int32), np.full(size, -1, np.int32), np.full(size, -1, np.int32), bits, words)
        trie.base[place[:len(bases)]] = bases
        trie.parent[place[1:]] = place[parent]
        trie.phrase[place[above]] = np.arange(count)
        return trie

    def match(self, text: np.ndarray) -> np.ndarray:
        """The phrase that starts at every position of a sequence of word numbers, or -1.

        Negative numbers match nothing. Every level moves all positions that are
        still on a path.
        """
        found = np.full(len(text), -1, np.int32)
        at = np.flatnonzero(text[:max(len(text) - self.words + 1, 0)] >= 0)
        state = np.zeros(len(at), np.int32)
        for word in range(self.words):
            number = text[at + word]
            known = (number >= 0) & (number < 1 << 2 * self.bits)
            at, state, number = at[known], state[known], number[known]
            for symbol in (lambda n: n >> self.bits, lambda n: n & (1 << self.bits) - 1):
                place = self.base[state] + symbol(number)
                on_path = self.parent[place] == state
                at, state, number = at[on_path], place[on_path], number[on_path]
        found[at] = self.phrase[state]
        return found
