"""A trie packed into two arrays, built from sorted sequences of small numbers."""

from __future__ import annotations

import numpy as np

#: Free slots that a node with several children is tried at before it goes to the end.
TRIES = 64


class DoubleArray:
    """State s has the child BASE[s] + c for code c exactly if CHECK there is s.

    Codes must be dense, since a node's children lie as far apart as their codes.
    The root is state 0.
    """

    def __init__(self, size: int = 1024) -> None:
        self.base = np.zeros(size, np.int64)
        self.check = np.full(size, -1, np.int64)
        self.check[0] = 0
        self._full = 1  # no free slot is looked for before this one

    def _reach(self, size: int) -> None:
        if size > len(self.check):
            more = max(size, 2 * len(self.check)) - len(self.check)
            self.base = np.concatenate([self.base, np.zeros(more, np.int64)])
            self.check = np.concatenate([self.check, np.full(more, -1, np.int64)])

    def _free(self, n: int) -> np.ndarray:
        """The first ``n`` free slots."""
        free = np.flatnonzero(self.check[self._full:] < 0)[:n] + self._full
        if len(free) < n:
            self._reach(len(self.check) + n)
            free = np.flatnonzero(self.check[self._full:] < 0)[:n] + self._full
        return free

    def _place(self, apart: np.ndarray) -> int:
        """A slot for a first child whose siblings lie ``apart`` from it."""
        free = self._free(TRIES)
        self._reach(int(free[-1] + apart[-1]) + 1)
        fits = np.flatnonzero((self.check[free[:, None] + apart] < 0).all(axis=1))
        if len(fits):
            return int(free[fits[0]])
        end = len(self.check)
        self._reach(end + int(apart[-1]) + 1)
        self._full = int(free[-1])  # crowded up to here
        return end

    def add(self, parents: np.ndarray, codes: np.ndarray) -> np.ndarray:
        """Give childless ``parents`` one child for each code, sorted by both; the new states."""
        starts = np.flatnonzero(np.concatenate([[True], parents[1:] != parents[:-1]]))
        sizes = np.diff(starts, append=len(parents))
        states = np.empty(len(parents), np.int64)
        single = starts[sizes == 1]
        states[single] = slots = self._free(len(single))
        self.base[parents[single]] = slots - codes[single]
        self.check[slots] = parents[single]
        for start, size in zip(starts[sizes > 1].tolist(), sizes[sizes > 1].tolist()):
            apart = codes[start:start + size] - codes[start]
            slot = self._place(apart)
            self.base[parents[start]] = slot - codes[start]
            self.check[slot + apart] = parents[start]
            states[start:start + size] = slot + apart
        return states

    def child(self, states: np.ndarray, codes: np.ndarray) -> np.ndarray:
        """The states that ``codes`` lead to, -1 where there is none."""
        to = self.base[states] + codes
        inside = (to > 0) & (to < len(self.check))
        return np.where(inside & (self.check[np.where(inside, to, 0)] == states), to, -1)


def nodes_of(codes: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Number the nodes that sorted sequences pass, in the order in which they are first met.

    Sequence i is ``codes[starts[i]:starts[i] + lengths[i]]``. The result holds
    ``lengths[i] + 1`` numbers for it, from the root's on. Where a sequence is the
    only one left in its node, the rest of it is a tail and needs no array slots.
    """
    trie = DoubleArray()
    first = np.cumsum(lengths + 1) - (lengths + 1)
    node = np.full(int((lengths + 1).sum()), -1, np.int64)
    node[first] = 0
    state = np.zeros(len(lengths), np.int64)
    active, depth = np.flatnonzero(lengths > 0), 0
    while len(active):
        at, code = state[active], codes[starts[active] + depth]
        new = np.concatenate([[True], (at[1:] != at[:-1]) | (code[1:] != code[:-1])])
        trie.add(at[new], code[new])
        state[active] = trie.child(at, code)
        depth += 1
        node[first[active] + depth] = state[active]
        shared = np.diff(np.flatnonzero(new), append=len(active))[np.cumsum(new) - 1] > 1
        active = active[shared & (lengths[active] > depth)]
    tails = np.flatnonzero(node < 0)
    node[tails] = len(trie.check) + np.arange(len(tails))
    _, met, of = np.unique(node, return_index=True, return_inverse=True)
    rank = np.empty(len(met), np.int64)
    rank[np.argsort(met)] = np.arange(len(met))
    return rank[of]
