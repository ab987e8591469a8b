"""A double-array trie (Aoe, 1989) over byte strings, with lookups vectorized across start positions."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter

import numpy as np

_ALPHABET_SIZE = 256
_NONE = -1


@dataclass(frozen=True)
class DoubleArrayTrie:
    """State ``s`` transitions on byte ``b`` to ``t = base[s] + b`` if ``check[t] == s``. The root is state 0."""

    base: np.ndarray
    check: np.ndarray
    value: np.ndarray

    @classmethod
    def build(cls, entries: Mapping[bytes, int]) -> DoubleArrayTrie:
        """Build a trie from non-empty keys and non-negative values, allocating child slots first-fit."""
        base, check, value = {}, {}, {}
        occupied = bytearray(b"\1") + bytes(2 * _ALPHABET_SIZE)
        stack = [(0, 0, sorted(entries))]
        while stack:
            state, depth, keys = stack.pop()
            if keys and len(keys[0]) == depth:
                value[state] = entries[keys.pop(0)]
            children = {
                label: list(group) for label, group in groupby(keys, itemgetter(depth))
            }
            if not children:
                continue
            min_label = min(children)
            offset = occupied.find(0, min_label) - min_label
            while any(occupied[offset + label] for label in children):
                offset = occupied.find(0, offset + min_label + 1) - min_label
            base[state] = offset
            occupied += bytes(max(offset + 2 * _ALPHABET_SIZE + 1 - len(occupied), 0))
            for label, group in children.items():
                occupied[offset + label], check[offset + label] = 1, state
                stack.append((offset + label, depth + 1, group))

        def as_array(slots: dict[int, int], default: int) -> np.ndarray:
            array = np.full(len(occupied), default, np.int32)
            array[list(slots)] = list(slots.values())
            return array

        return cls(as_array(base, 0), as_array(check, _NONE), as_array(value, _NONE))

    def prefix_matches(
        self, data: np.ndarray, starts: np.ndarray, limits: np.ndarray
    ) -> list[np.ndarray]:
        """Return the start, end and value of every key found in ``data`` at one of ``starts``, within its limit."""
        matches = [(starts[:0], starts[:0], self.value[:0])]
        states = np.zeros(len(starts), np.int32)
        ends = starts
        while len(starts):
            next_states = self.base[states] + data[ends]
            has_transition = self.check[next_states] == states
            ends = ends + 1
            terminal = np.flatnonzero(
                has_transition & (self.value[next_states] != _NONE)
            )
            matches.append(
                (starts[terminal], ends[terminal], self.value[next_states[terminal]])
            )
            active = np.flatnonzero(has_transition & (ends < limits))
            states = next_states[active]
            starts = starts[active]
            ends = ends[active]
            limits = limits[active]
        return [np.concatenate(column) for column in zip(*matches)]
