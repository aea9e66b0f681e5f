"""Infer credential formats from examples as probabilistic automata.

The examples form a prefix tree over character classes. States whose suffix distributions are
indistinguishable under a Hoeffding test are merged, creating loops and shared suffixes that also
accept unseen values of the same format (ALERGIA; Carrasco and Oncina, 1994).
"""

from __future__ import annotations

import math
import string
import sys
from collections import Counter
from collections.abc import Iterable
from dataclasses import dataclass, field

from pyspark import cloudpickle

# Pickle this module by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Hexadecimal letters get separate classes. Each unlisted character forms a singleton class.
_CHAR_CLASSES = (
    string.digits,
    string.ascii_lowercase[:6],
    string.ascii_lowercase[6:],
    string.ascii_uppercase[:6],
    string.ascii_uppercase[6:],
)
_CHAR_TO_CLASS = {
    char: char_class for char_class in _CHAR_CLASSES for char in char_class
}
_END_SYMBOL = ""


@dataclass(frozen=True)
class Automaton:
    """A transition table mapping each state and character to the next state and log2 probability.

    State 0 is the initial state. The empty string marks the end of the value.
    """

    moves: tuple[dict[str, tuple[int, float]], ...]

    def log_likelihood(self, value: str) -> float:
        """Return a value's log2 probability, or negative infinity if the automaton rejects it."""
        state, log_prob = 0, 0.0
        for char in (*value, _END_SYMBOL):
            if (transition := self.moves[state].get(char)) is None:
                return -math.inf
            state = transition[0]
            log_prob = log_prob + transition[1]
        return log_prob


@dataclass(eq=False)
class _State:
    counts: Counter = field(default_factory=Counter)
    children: dict[str, _State] = field(default_factory=dict)


def infer_automaton(examples: Iterable[str], significance: float = 0.01) -> Automaton:
    """Infer an automaton from examples. A lower ``significance`` merges states more readily."""
    states = [_build_prefix_tree(sorted(examples))]
    while frontier := [
        (parent, symbol)
        for parent in states
        for symbol, child in parent.children.items()
        if child not in states
    ]:
        # Process the most frequent transition first, since the test has the most power there.
        parent, symbol = max(frontier, key=lambda edge: edge[0].counts[edge[1]])
        candidate = parent.children[symbol]
        compatible = (
            state for state in states if _are_compatible(state, candidate, significance)
        )
        if merge_target := next(compatible, None):
            parent.children[symbol] = merge_target
            _merge_subtree(candidate, merge_target)
        else:
            states.append(candidate)
    return Automaton(tuple(_build_transitions(state, states) for state in states))


def _build_prefix_tree(examples: Iterable[str]) -> _State:
    root = _State()
    for example in examples:
        state = root
        for char in example:
            symbol = _CHAR_TO_CLASS.get(char, char)
            state.counts[symbol] += 1
            state = state.children.get(symbol) or state.children.setdefault(
                symbol, _State()
            )
        state.counts[_END_SYMBOL] += 1
    return root


def _are_compatible(state: _State, candidate: _State, significance: float) -> bool:
    """Check that two states and their descendants pass the Hoeffding test on symbol frequencies."""
    margin = math.sqrt(math.log(2 / significance) / 2)
    stack = [(state, candidate)]
    while stack:
        left, right = stack.pop()
        n_left = left.counts.total()
        n_right = right.counts.total()
        bound = margin * (n_left**-0.5 + n_right**-0.5)
        for symbol in left.counts | right.counts:
            if (
                abs(left.counts[symbol] / n_left - right.counts[symbol] / n_right)
                > bound
            ):
                return False
        # Skip the descendants of low-count states, where no difference could exceed the bound.
        if n_right > margin**2:
            shared_symbols = left.children.keys() & right.children.keys()
            stack += [
                (left.children[symbol], right.children[symbol])
                for symbol in shared_symbols
            ]
    return True


def _merge_subtree(source_root: _State, target_root: _State) -> None:
    stack = [(source_root, target_root)]
    while stack:
        source, target = stack.pop()
        target.counts.update(source.counts)
        for symbol, child in source.children.items():
            if target.children.setdefault(symbol, child) is not child:
                stack.append((child, target.children[symbol]))


def _build_transitions(
    state: _State, states: list[_State]
) -> dict[str, tuple[int, float]]:
    """Build a state's transitions, splitting each class's probability evenly among its characters."""
    transitions, total = {}, state.counts.total()
    for symbol, count in state.counts.items():
        chars = list(symbol) or [_END_SYMBOL]
        target = states.index(state.children.get(symbol, state))
        transitions |= dict.fromkeys(
            chars, (target, math.log2(count / total / len(chars)))
        )
    return transitions
