"""Probabilistic automata for string formats, inferred from examples.

The examples form a prefix tree.  Two states are merged when the frequencies
of what follows them differ by no more than chance allows (Hoeffding bound),
which turns the tree into a small automaton with loops.
"""

from __future__ import annotations

import math

#: Log2 probability of a step that no example took, the same for all automata.
UNSEEN = -10.0

#: Characters count by kind: digits, letters that are hexadecimal digits, other letters, and each other sign by itself.
SHAPE = str.maketrans(
    "0123456789" "abcdef" "ghijklmnopqrstuvwxyz" "ABCDEF" "GHIJKLMNOPQRSTUVWXYZ",
    "0" * 10 + "a" * 6 + "g" * 20 + "A" * 6 + "G" * 20,
)


class FormatAutomaton:
    """Log likelihood of strings, per character, under a format learned from examples."""

    def __init__(self, examples: list[str], alpha: float = 0.01):
        self.visits, self.ends, self.next = [0], [0], [{}]
        self.uses: list[dict[str, int]] = [{}]
        for text in examples:
            self._insert(text.translate(SHAPE))
        self.bound = math.sqrt(0.5 * math.log(2 / alpha))
        self._merge_states()

    def _insert(self, text: str) -> None:
        state = 0
        self.visits[0] += 1
        for symbol in text:
            to = self.next[state].get(symbol)
            if to is None:
                to = self.next[state][symbol] = len(self.visits)
                self.visits.append(0)
                self.ends.append(0)
                self.next.append({})
                self.uses.append({})
            self.uses[state][symbol] = self.uses[state].get(symbol, 0) + 1
            state = to
            self.visits[state] += 1
        self.ends[state] += 1

    def _close(self, a: int, n: int, b: int, m: int) -> bool:
        return abs(a / n - b / m) < self.bound * (1 / math.sqrt(n) + 1 / math.sqrt(m))

    def _alike(self, red: int, blue: int) -> bool:
        todo = [(red, blue)]
        while todo:
            a, b = todo.pop()
            n, m = self.visits[a], self.visits[b]
            if not self._close(self.ends[a], n, self.ends[b], m):
                return False
            for symbol in self.uses[a].keys() | self.uses[b].keys():
                if not self._close(self.uses[a].get(symbol, 0), n, self.uses[b].get(symbol, 0), m):
                    return False
                if symbol in self.next[a] and symbol in self.next[b]:
                    todo.append((self.next[a][symbol], self.next[b][symbol]))
        return True

    def _fold(self, red: int, blue: int) -> None:
        """Add the tree below ``blue`` to the automaton from ``red`` on."""
        todo = [(red, blue)]
        while todo:
            a, b = todo.pop()
            self.visits[a] += self.visits[b]
            self.ends[a] += self.ends[b]
            for symbol, n in self.uses[b].items():
                self.uses[a][symbol] = self.uses[a].get(symbol, 0) + n
                if symbol in self.next[a]:
                    todo.append((self.next[a][symbol], self.next[b][symbol]))
                else:
                    self.next[a][symbol] = self.next[b][symbol]

    def _merge_states(self) -> None:
        red = [0]
        while True:
            blue = [(self.visits[to], state, symbol, to) for state in red for symbol, to in self.next[state].items() if to not in red]
            if not blue:
                return
            _, state, symbol, to = max(blue)
            for other in red:
                if self._alike(other, to):
                    self.next[state][symbol] = other
                    self._fold(other, to)
                    break
            else:
                red.append(to)

    def likelihood(self, text: str) -> float:
        """Mean log2 probability of the string's characters and its end; an unseen character leaves the state as it is."""
        state, total, n = 0, 0.0, len(text) + 1
        for symbol in text.translate(SHAPE):
            uses = self.uses[state].get(symbol)
            if uses is None:
                total += UNSEEN
                continue
            total += math.log2(uses / self.visits[state])
            state = self.next[state][symbol]
        return (total + (math.log2(self.ends[state] / self.visits[state]) if self.ends[state] else UNSEEN)) / n

    def accepts(self, text: str) -> bool:
        """Whether the automaton can follow the whole string and end there."""
        state = 0
        for symbol in text.translate(SHAPE):
            if symbol not in self.next[state]:
                return False
            state = self.next[state][symbol]
        return self.ends[state] > 0
