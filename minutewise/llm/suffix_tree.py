"""A suffix tree with constant-time answers to "how long do two suffixes agree?"."""

from __future__ import annotations

import numpy as np


class SuffixTree:
    """The suffixes of some numbers (0 or more), with the empty one at the end.

    Built from left to right by Ukkonen's method in time proportional to the length. ``order`` has the suffixes as
    an Euler tour of the tree meets them, smaller numbers first, and ``rank`` where each one stands there. For
    each suffix the tour also notes how deep the node lies where it turned from the one before; the
    lowest common ancestor of two suffixes is the shallowest of the nodes noted between them.
    """

    def __init__(self, numbers: list[int]):
        self.text = [*numbers, -1]
        self._grow()
        self.order, turns = self._tour(smaller_first=True)
        self.rank = np.empty(len(self.text), dtype=np.int64)
        self.rank[self.order] = np.arange(len(self.text))
        self.lowest = [np.array(turns, dtype=np.int32)]
        while 2 << (len(self.lowest) - 1) <= len(turns):
            half = 1 << (len(self.lowest) - 1)
            self.lowest.append(np.minimum(self.lowest[-1][:-half], self.lowest[-1][half:]))

    def _grow(self) -> None:
        text = self.text
        self.first, self.end, self.children = first, end, children = [0], [0], [{}]
        link = [0]
        # The next suffix to add begins with ``length`` more numbers from ``place`` on below ``node``.
        node, place, length, missing = 0, 0, 0, 0
        for i, number in enumerate(text):
            missing += 1
            split = 0
            while missing:
                if not length:
                    place = i
                below = children[node].get(text[place])
                if below is None:
                    children[node][text[place]] = len(first)
                    first.append(i)
                    end.append(len(text))
                    children.append(None)
                    link.append(0)
                    if split:
                        link[split] = node
                        split = 0
                else:
                    start = first[below]
                    span = (end[below] if end[below] <= i else i + 1) - start
                    if length >= span and children[below] is not None:
                        node, place, length = below, place + span, length - span
                        continue
                    if text[start + length] == number:
                        length += 1
                        if split:
                            link[split] = node
                        break
                    middle = len(first)
                    first += (start, i)
                    end += (start + length, len(text))
                    children += ({text[start + length]: below, number: middle + 1}, None)
                    link += (0, 0)
                    children[node][text[place]] = middle
                    first[below] = start + length
                    if split:
                        link[split] = middle
                    split = middle
                missing -= 1
                if node:
                    node = link[node]
                elif length:
                    length -= 1
                    place = i - missing + 1

    def _tour(self, smaller_first: bool) -> tuple[list[int], list[int]]:
        """The suffixes in order, and the depth where the tour turned to each. A suffix that ends comes first."""
        first, end, children, size = self.first, self.end, self.children, len(self.text)
        order, turns = [], []
        waiting = [(0, 0, 0)]
        while waiting:
            node, depth, turn = waiting.pop()
            below = children[node]
            if below is None:
                order.append(size - depth)
                turns.append(turn)
                continue
            # The last one is visited next.
            numbers = sorted(below, reverse=smaller_first)
            if numbers[0] < 0:
                numbers.append(numbers.pop(0))
            for number in numbers:
                child = below[number]
                waiting.append((child, depth + end[child] - first[child], depth))
            child, deep, _ = waiting.pop()
            waiting.append((child, deep, turn))
        return order, turns

    def order_with_larger_first(self) -> list[int]:
        """The suffixes in order if larger numbers came before smaller ones; a suffix that ends still comes first."""
        return self._tour(smaller_first=False)[0]

    def common(self, one: np.ndarray, other: np.ndarray) -> np.ndarray:
        """How many numbers the suffixes at ``one`` and ``other`` (never the same) have in common at their start."""
        a, b = self.rank[one], self.rank[other]
        low, high = np.minimum(a, b) + 1, np.maximum(a, b) + 1
        level = np.frexp(high - low)[1] - 1
        out = np.empty(len(low), dtype=np.int64)
        for k in np.unique(level):
            at = level == k
            out[at] = np.minimum(self.lowest[k][low[at]], self.lowest[k][high[at] - (1 << int(k))])
        return out
