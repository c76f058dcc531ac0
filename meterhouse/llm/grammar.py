"""A weighted finite-state grammar for scoring hostile clauses.

Five small transducers each handle one rule: negation, reported speech, threats, insults and their
target. They compose into a single deterministic transducer over a sentence's token classes. Weights
are multiplied along a clause, and the product is its score if the clause boundary is rewritten to a
verdict token. For example, "you idiot" scores 2, "an idiot" 1, "you are not an idiot" 0.3, and
"they said you are an idiot" 0.4.
"""

from __future__ import annotations

from collections.abc import Callable, Hashable, Iterable
from dataclasses import dataclass
from enum import IntEnum, auto
from functools import reduce


class Token(IntEnum):
    """Token classes, plus the two verdicts that a clause boundary can be rewritten to."""

    WORD = 0
    INSULT = auto()
    HARM = auto()
    INTENT = auto()
    TARGET = auto()
    NEGATION = auto()
    REPORT = auto()
    QUOTE = auto()
    PAUSE = auto()
    STOP = auto()
    INSULTING = auto()
    THREATENING = auto()


_VERDICTS = (Token.INSULTING, Token.THREATENING)
_BOUNDARIES = frozenset({Token.PAUSE, Token.STOP, *_VERDICTS})
HOSTILE_TOKENS = (Token.INSULT, Token.HARM)

# (next state, output token, weight)
Arc = tuple[Hashable, Token, float]


@dataclass(frozen=True)
class GrammarWeights:
    """Clause weight multipliers. ``reach`` is the scope of a negation or intent, in tokens."""

    threat: float = 2.0
    targeted: float = 2.0
    aimless_threat: float = 0.1
    negated: float = 0.15
    reported: float = 0.2
    reach: int = 3


@dataclass(frozen=True)
class Transducer:
    """Transition table ``arcs[state][token]``. Starts in state 0 and resets on every ``STOP``."""

    arcs: tuple[tuple[Arc, ...], ...]

    @classmethod
    def explore(
        cls, start: Hashable, transition: Callable[[Hashable, Token], Arc]
    ) -> Transducer:
        """Build a transducer by enumerating the states reachable from ``start``."""
        states, arcs = [start], []
        state_ids = {start: 0}
        for state in states:
            state_arcs = [transition(state, token) for token in Token]
            for next_state, _, _ in state_arcs:
                if state_ids.setdefault(next_state, len(states)) == len(states):
                    states.append(next_state)
            arcs.append(
                tuple(
                    (state_ids[next_state], *rest) for next_state, *rest in state_arcs
                )
            )
        return cls(tuple(arcs))

    def compose(self, other: Transducer) -> Transducer:
        """Return the composition that feeds this transducer's output into ``other``."""

        def transition(state: tuple[int, int], token: Token) -> Arc:
            left_state, intermediate_token, left_weight = self.arcs[state[0]][token]
            right_state, output, right_weight = other.arcs[state[1]][intermediate_token]
            return (left_state, right_state), output, left_weight * right_weight

        return Transducer.explore((0, 0), transition)

    def clauses(
        self, tokens: Iterable[int], strengths: Iterable[float]
    ) -> list[tuple[int, float]]:
        """Return the closing token index and the score of each clause that has a verdict.

        The score is the clause's path weight multiplied by its maximum word strength.
        """
        scores = []
        state = 0
        path_weight = 1.0
        max_strength = 0.0
        for index, (token, strength) in enumerate(zip(tokens, strengths, strict=True)):
            state, output, weight = self.arcs[state][token]
            path_weight = path_weight * weight
            max_strength = max(max_strength, strength)
            if output in _BOUNDARIES:
                if output in _VERDICTS:
                    scores.append((index, path_weight * max_strength))
                path_weight, max_strength = 1.0, 0.0
        return scores


def build_hostile_clause_transducer(
    weights: GrammarWeights = GrammarWeights(),
) -> Transducer:
    builders = (negation, reported_speech, threat, insult, target)
    return reduce(Transducer.compose, (builder(weights) for builder in builders))


def negation(weights: GrammarWeights) -> Transducer:
    """Down-weight a hostile word in the scope of a negation. A second negation cancels the first."""

    def transition(scope: int, token: Token) -> Arc:
        if token == Token.NEGATION:
            return (0 if scope else weights.reach), token, 1.0
        if token in HOSTILE_TOKENS and scope:
            return 0, token, weights.negated
        return (0 if token in _BOUNDARIES else max(scope - 1, 0)), token, 1.0

    return Transducer.explore(0, transition)


def reported_speech(weights: GrammarWeights) -> Transducer:
    """Down-weight a clause once if a hostile word is quoted or follows a reporting verb."""

    def transition(state: tuple[bool, bool, bool], token: Token) -> Arc:
        quoted, reporting, discounted = state
        if token in _BOUNDARIES:
            return (quoted and token != Token.STOP, False, False), token, 1.0
        if token in HOSTILE_TOKENS and (quoted or reporting) and not discounted:
            return (quoted, reporting, True), token, weights.reported
        quoted = quoted != (token == Token.QUOTE)
        reporting = reporting or token == Token.REPORT
        return (quoted, reporting, discounted), token, 1.0

    return Transducer.explore((False, False, False), transition)


def threat(weights: GrammarWeights) -> Transducer:
    """Label a clause as threatening if a harm word occurs in the scope of an intent word."""
    threat_state = -1

    def transition(scope: int, token: Token) -> Arc:
        if token in _BOUNDARIES:
            return (
                (0, Token.THREATENING, weights.threat)
                if scope == threat_state
                else (0, token, 1.0)
            )
        if scope == threat_state or (token == Token.HARM and scope):
            return threat_state, token, 1.0
        return (
            (weights.reach if token == Token.INTENT else max(scope - 1, 0)),
            token,
            1.0,
        )

    return Transducer.explore(0, transition)


def insult(weights: GrammarWeights) -> Transducer:
    """Label a clause containing insults as insulting, weighted by their count (capped at 3)."""

    def transition(count: int, token: Token) -> Arc:
        if token in _BOUNDARIES and count:
            return 0, Token.INSULTING, float(count)
        return min(count + (token == Token.INSULT), 3), token, 1.0

    return Transducer.explore(0, transition)


def target(weights: GrammarWeights) -> Transducer:
    """Up-weight a verdict if the clause addresses someone, and down-weight untargeted threats."""

    def transition(has_target: bool, token: Token) -> Arc:
        if token in _VERDICTS and has_target:
            return False, token, weights.targeted
        if token in _BOUNDARIES:
            return (
                False,
                token,
                weights.aimless_threat if token == Token.THREATENING else 1.0,
            )
        return has_target or token == Token.TARGET, token, 1.0

    return Transducer.explore(False, transition)
