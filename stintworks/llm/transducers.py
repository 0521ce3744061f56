"""Deterministic weighted finite-state transducers, with composition and transition tables."""

from collections.abc import Callable, Hashable, Sequence
from typing import NamedTuple


class Arc(NamedTuple):
    """A transition's next state, output symbol and weight. Weights multiply under composition."""

    state: Hashable
    output: int
    weight: float = 1.0


class Transducer(NamedTuple):
    """A transducer defined by a start state, a transition function and a final-weight function."""

    start: Hashable
    arc: Callable[[Hashable, int], Arc]
    final: Callable[[Hashable], float] = lambda state: 1.0


class TransitionTable(NamedTuple):
    """A compiled transducer, indexed as ``arcs[state][symbol]``. The start state is 0."""

    arcs: list[list[Arc]]
    finals: list[float]


def compose(first: Transducer, second: Transducer) -> Transducer:
    """Compose two transducers so that ``second`` consumes the output of ``first``."""

    def transition(states: tuple, symbol: int) -> Arc:
        inner = first.arc(states[0], symbol)
        outer = second.arc(states[1], inner.output)
        return Arc(
            (inner.state, outer.state), outer.output, inner.weight * outer.weight
        )

    def get_final_weight(states: tuple) -> float:
        return first.final(states[0]) * second.final(states[1])

    return Transducer((first.start, second.start), transition, get_final_weight)


def build_transition_table(
    transducer: Transducer, alphabet: Sequence[int]
) -> TransitionTable:
    """Tabulate the arcs of all reachable states. ``alphabet`` must be 0, 1, 2, ... in order."""
    states = [transducer.start]
    state_ids = {transducer.start: 0}
    arcs = []
    while len(arcs) < len(states):
        row = [transducer.arc(states[len(arcs)], symbol) for symbol in alphabet]
        for arc in row:
            if state_ids.setdefault(arc.state, len(states)) == len(states):
                states.append(arc.state)
        arcs.append([arc._replace(state=state_ids[arc.state]) for arc in row])
    return TransitionTable(arcs, [transducer.final(state) for state in states])
