"""Probabilistic automata learned from examples: prefix-tree states whose futures look alike are merged."""

from __future__ import annotations

from collections import deque
from collections.abc import Iterable
from math import log, sqrt

import numpy as np

_SURPRISE = 0.01
_SYMBOLS = 128


class Grammar:
    """States with the number of strings that pass through each, end there, and leave it by each character."""

    def __init__(self, examples: Iterable[str], certainty: float = 0.05):
        self.through, self.ends, self.leave, self.next = [0], [0], [{}], [{}]
        for text in examples:
            self._add(text)
        self._merge_states(sqrt(0.5 * log(2 / certainty)))

    def _add(self, text: str) -> None:
        state = 0
        for c in text:
            self.through[state] += 1
            self.leave[state][c] = self.leave[state].get(c, 0) + 1
            if c not in self.next[state]:
                self.next[state][c] = len(self.next)
                for column, new in ((self.through, 0), (self.ends, 0), (self.leave, {}), (self.next, {})):
                    column.append(new)
            state = self.next[state][c]
        self.through[state] += 1
        self.ends[state] += 1

    def _alike(self, a: int, b: int, width: float) -> bool:
        """Whether chance explains the different shares (by Hoeffding's bound) of both states and all that follow."""
        pairs = [(a, b)]
        while pairs:
            a, b = pairs.pop()
            n, m = self.through[a], self.through[b]
            most = width * (1 / sqrt(n) + 1 / sqrt(m))
            if abs(self.ends[a] / n - self.ends[b] / m) > most:
                return False
            for c in self.leave[a].keys() | self.leave[b].keys():
                if abs(self.leave[a].get(c, 0) / n - self.leave[b].get(c, 0) / m) > most:
                    return False
                if c in self.next[a] and c in self.next[b]:
                    pairs.append((self.next[a][c], self.next[b][c]))
        return True

    def _fold(self, a: int, b: int) -> None:
        """Add the tree below ``b`` to ``a``."""
        pairs = [(a, b)]
        while pairs:
            a, b = pairs.pop()
            self.through[a] += self.through[b]
            self.ends[a] += self.ends[b]
            for c, count in self.leave[b].items():
                self.leave[a][c] = self.leave[a].get(c, 0) + count
                if c in self.next[a]:
                    pairs.append((self.next[a][c], self.next[b][c]))
                else:
                    self.next[a][c] = self.next[b][c]

    def _merge_states(self, width: float) -> None:
        """Visit states from the root on: each joins the first settled state that it is like, or is settled itself."""
        settled, waiting = [0], deque((0, c) for c in sorted(self.next[0]))
        is_settled = {0}
        while waiting:
            parent, c = waiting.popleft()
            state = self.next[parent][c]
            if state in is_settled:
                continue
            like = next((s for s in settled if self._alike(s, state, width)), None)
            if like is None:
                settled.append(state)
                is_settled.add(state)
                waiting.extend((state, d) for d in sorted(self.next[state]))
            else:
                self.next[parent][c] = like
                self._fold(like, state)
                waiting.extend((s, d) for s in settled for d in sorted(self.next[s]) if self.next[s][d] not in is_settled)
        self.states = settled

    def tables(self) -> Tables:
        return Tables(self)


class Tables:
    """A grammar as arrays, to score many strings at once. Characters never seen in a state lead back to the start."""

    def __init__(self, grammar: Grammar):
        number = {s: i for i, s in enumerate(grammar.states)}
        self.next = np.zeros((len(number), _SYMBOLS), np.int32)
        chance = np.full((len(number), _SYMBOLS + 1), _SURPRISE / _SYMBOLS)
        for s, i in number.items():
            n = grammar.through[s]
            if not n:
                chance[i] = 1 / _SYMBOLS
                continue
            for c, count in grammar.leave[s].items():
                self.next[i, ord(c)] = number[grammar.next[s][c]]
                chance[i, ord(c)] += (1 - _SURPRISE) * count / n
            chance[i, _SYMBOLS] += (1 - _SURPRISE) * grammar.ends[s] / n
        self.log_chance = np.log(chance)

    def score(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """The log likelihood of each ASCII string in ``data``, cut by ``offsets``."""
        size = np.diff(offsets)
        order = np.argsort(-size, kind="stable")
        start, size = offsets[:-1][order], size[order]
        state, total = np.zeros(len(order), np.int32), np.zeros(len(order))
        open_ = len(order)
        for at in range(int(size.max(initial=0))):
            open_ = int(np.searchsorted(-size[:open_], -at, "left"))
            c = data[start[:open_] + at]
            total[:open_] += self.log_chance[state[:open_], c]
            state[:open_] = self.next[state[:open_], c]
        total += self.log_chance[state, _SYMBOLS]
        out = np.empty_like(total)
        out[order] = total
        return out
