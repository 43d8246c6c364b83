"""Probabilistic automata inferred from example strings by merging prefix-tree states.

The examples' prefix tree counts how often each state is reached, left by each
symbol, and ended in. States whose frequencies differ by less than a Hoeffding
bound, and whose successors do too, are merged. The result gives any string a
probability, so strings of the examples' format score high.
"""

from __future__ import annotations

import math
from collections import Counter

#: Symbols: hexadecimal digits by letter or digit, other letters by case, each sign itself.
CLASSES = {"0": "0123456789", "a": "abcdef", "g": "ghijklmnopqrstuvwxyz"} | {
    "A": "ABCDEF",
    "G": "GHIJKLMNOPQRSTUVWXYZ",
}
_CLASS_OF = str.maketrans({char: name for name, chars in CLASSES.items() for char in chars})
_SPREAD = {name: -math.log(len(chars)) for name, chars in CLASSES.items()}


class Automaton:
    """States with arrivals, endings and counted transitions; state 0 is the start."""

    def __init__(self, examples: list[str], confidence: float = 0.01):
        self.reached, self.ended = [0], [0]
        self.next: list[dict[str, int]] = [{}]
        self.used: list[Counter] = [Counter()]
        for example in examples:
            self._insert(example.translate(_CLASS_OF))
        self.bound = math.sqrt(0.5 * math.log(2 / confidence))
        self._merge()
        self.symbols = {symbol for used in self.used for symbol in used}

    def _insert(self, symbols: str) -> None:
        state = 0
        self.reached[0] += 1
        for symbol in symbols:
            if symbol not in self.next[state]:
                self.next[state][symbol] = len(self.reached)
                self.reached.append(0)
                self.ended.append(0)
                self.next.append({})
                self.used.append(Counter())
            self.used[state][symbol] += 1
            state = self.next[state][symbol]
            self.reached[state] += 1
        self.ended[state] += 1

    def _alike(self, one: int, two: int) -> bool:
        waiting = [(one, two)]
        while waiting:
            a, b = waiting.pop()
            na, nb = self.reached[a], self.reached[b]
            most = self.bound * (1 / math.sqrt(na) + 1 / math.sqrt(nb))
            if abs(self.ended[a] / na - self.ended[b] / nb) > most:
                return False
            for symbol in self.used[a].keys() | self.used[b].keys():
                if abs(self.used[a][symbol] / na - self.used[b][symbol] / nb) > most:
                    return False
                if symbol in self.next[a] and symbol in self.next[b]:
                    waiting.append((self.next[a][symbol], self.next[b][symbol]))
        return True

    def _merge(self) -> None:
        """Grow the merged part from the start; each state on its edge joins it or is kept."""
        kept, edge = [0], [(0, symbol) for symbol in sorted(self.next[0])]
        while edge:
            parent, symbol = edge.pop(0)
            state = self.next[parent][symbol]
            if state in kept:
                continue
            twin = next((k for k in kept if self._alike(k, state)), None)
            if twin is None:
                kept.append(state)
                edge += [(state, s) for s in sorted(self.next[state])]
            else:
                self.next[parent][symbol] = twin
                self._fold(twin, state)
                edge += [(k, s) for k in kept for s in sorted(self.next[k])
                         if self.next[k][s] not in kept and (k, s) not in edge]

    def _fold(self, into: int, state: int) -> None:
        """Add a subtree's counts to the state it is merged with, and so on below."""
        waiting = [(into, state)]
        while waiting:
            a, b = waiting.pop()
            self.reached[a] += self.reached[b]
            self.ended[a] += self.ended[b]
            self.used[a] += self.used[b]
            for symbol, child in self.next[b].items():
                if symbol in self.next[a]:
                    waiting.append((self.next[a][symbol], child))
                else:
                    self.next[a][symbol] = child

    def score(self, string: str) -> float:
        """Natural log-likelihood of ``string`` for each of its characters."""
        state, total, kinds = 0, 0.0, len(self.symbols) + 2
        for symbol in string.translate(_CLASS_OF):
            seen = self.used[state][symbol] + 0.01
            total += math.log(seen / (self.reached[state] + kinds / 100))
            total += _SPREAD.get(symbol, 0.0)
            # A symbol that no example has here costs much, but the rest still counts.
            state = self.next[state].get(symbol, state)
        total += math.log((self.ended[state] + 0.01) / (self.reached[state] + 0.1))
        return total / max(1, len(string))
