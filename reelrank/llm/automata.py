"""Probabilistic automata, learned from example strings by merging the states of their prefix tree.

Implements ALERGIA, from Carrasco and Oncina, "Learning stochastic regular grammars by means of
a state merging method" (1994).
"""

import math
from collections import Counter
from collections.abc import Iterable, Mapping
from dataclasses import dataclass

_END_SYMBOL = ""
# Maximum depth to which two states are compared. Without a limit, long examples take cubic time.
_LOOKAHEAD = 16


@dataclass(frozen=True)
class Automaton:
    """A probabilistic automaton whose states each map a symbol to (next state, log probability).

    State 0 is the start state. The empty symbol marks the end of a string.
    """

    states: list[dict[str, tuple[int, float]]]

    def log_likelihood(self, string: str) -> float:
        """Return the log probability of generating exactly this string, or -inf if impossible."""
        state, total = 0, 0.0
        for symbol in (*string, _END_SYMBOL):
            if symbol not in self.states[state]:
                return -math.inf
            state, log_probability = self.states[state][symbol]
            total += log_probability
        return total


class _State:
    """A state with the count and the target state of each outgoing symbol."""

    def __init__(self):
        self.counts: Counter[str] = Counter()
        self.next: dict[str, _State] = {}


def learn_automaton(examples: Iterable[str], significance: float = 0.05) -> Automaton:
    """Learn an automaton by red-blue state merging on the prefix tree of the examples.

    Each blue (frontier) state, most frequent first, is merged into a compatible red (finalized)
    state, or promoted to red if there is none. States are compatible unless a Hoeffding test at
    ``significance`` distinguishes their suffix distributions. A rare state passes that test against
    any other, so the compatible state that maximizes the likelihood of its symbols is chosen.
    """
    bound_scale = math.sqrt(math.log(2 / significance) / 2)
    red_states = {_build_prefix_tree(examples): 0}
    while frontier := [
        (parent, symbol)
        for parent in red_states
        for symbol, child in parent.next.items()
        if child not in red_states
    ]:
        parent, symbol = max(frontier, key=lambda edge: edge[0].counts[edge[1]])
        blue = parent.next[symbol]
        if compatible := [
            red for red in red_states if _is_compatible(red, blue, bound_scale)
        ]:
            parent.next[symbol] = max(
                compatible, key=lambda red: _log_likelihood(red, blue)
            )
            _merge_states(parent.next[symbol], blue)
        else:
            red_states[blue] = len(red_states)
    return Automaton([_build_transitions(state, red_states) for state in red_states])


def _build_prefix_tree(examples: Iterable[str]) -> _State:
    root = _State()
    for example in examples:
        state = root
        for symbol in example:
            state.counts[symbol] += 1
            state = state.next.get(symbol) or state.next.setdefault(symbol, _State())
        state.counts[_END_SYMBOL] += 1
    return root


def _is_compatible(red: _State, blue: _State, bound_scale: float) -> bool:
    """Check that the symbol frequencies of two states agree within the Hoeffding bound.

    Character classes are compared too, because individual symbols are rare in a large alphabet.
    """
    stack = [(red, blue, 0)]
    while stack:
        left, right, depth = stack.pop()
        bound = bound_scale * (
            left.counts.total() ** -0.5 + right.counts.total() ** -0.5
        )
        if bound < 1 and depth < _LOOKAHEAD:
            left_freq, right_freq = _relative_frequencies(
                left.counts
            ), _relative_frequencies(right.counts)
            if any(
                abs(left_freq[key] - right_freq[key]) > bound
                for key in left_freq.keys() | right_freq.keys()
            ):
                return False
            common_symbols = (key for key in right.next if key in left.next)
            stack += [
                (left.next[key], right.next[key], depth + 1) for key in common_symbols
            ]
    return True


def _relative_frequencies(counts: Counter[str]) -> Counter:
    frequencies, total = Counter(), counts.total()
    for symbol, count in counts.items():
        frequencies[symbol] += count / total
        frequencies[symbol.isdigit(), symbol.islower(), symbol.isupper()] += (
            count / total
        )
    return frequencies


def _log_likelihood(red: _State, blue: _State) -> float:
    counts, total = red.counts, red.counts.total()
    return sum(
        n * math.log(counts[symbol] / total + 1e-4) for symbol, n in blue.counts.items()
    )


def _merge_states(red: _State, blue: _State) -> None:
    stack = [(red, blue)]
    while stack:
        target, source = stack.pop()
        target.counts.update(source.counts)
        for symbol, child in source.next.items():
            if target.next.setdefault(symbol, child) is not child:
                stack.append((target.next[symbol], child))


def _build_transitions(
    state: _State, state_ids: Mapping[_State, int]
) -> dict[str, tuple[int, float]]:
    total = state.counts.total()
    return {
        symbol: (state_ids.get(state.next.get(symbol), 0), math.log(count / total))
        for symbol, count in state.counts.items()
    }
