"""Deterministic weighted finite-state transducers over a small alphabet of integers."""

from __future__ import annotations

from collections.abc import Callable, Hashable, Iterable, Iterator
from dataclasses import dataclass

# Transition function: (state, input symbol) -> (next state, output symbol, weight).
Rule = Callable[[Hashable, int], tuple[Hashable, int, float]]


@dataclass(frozen=True)
class Transducer:
    """Transition table where ``arcs[state][symbol]`` is (next state, output symbol, weight). The start state is 0."""

    arcs: list[list[tuple[int, int, float]]]

    @classmethod
    def from_rule(cls, start: Hashable, rule: Rule, n_symbols: int) -> Transducer:
        """Build a transducer by evaluating ``rule`` on every state reachable from ``start``."""
        states, state_ids, arcs = [start], {start: 0}, []
        for state in states:
            arcs.append([])
            for symbol in range(n_symbols):
                next_state, output, weight = rule(state, symbol)
                if next_state not in state_ids:
                    state_ids[next_state] = len(states)
                    states.append(next_state)
                arcs[-1].append((state_ids[next_state], output, weight))
        return cls(arcs)

    def compose(self, second: Transducer) -> Transducer:
        """Return a transducer that feeds this one's output into ``second`` and multiplies their arc weights."""

        def composed_rule(
            states: tuple[int, int], symbol: int
        ) -> tuple[tuple[int, int], int, float]:
            first_state, first_output, first_weight = self.arcs[states[0]][symbol]
            second_state, output, second_weight = second.arcs[states[1]][first_output]
            return (first_state, second_state), output, first_weight * second_weight

        return Transducer.from_rule((0, 0), composed_rule, len(self.arcs[0]))

    def run(self, symbols: Iterable[int]) -> Iterator[tuple[int, float]]:
        """Yield the output symbol and arc weight for each input symbol."""
        state = 0
        for symbol in symbols:
            state, output, weight = self.arcs[state][symbol]
            yield output, weight
