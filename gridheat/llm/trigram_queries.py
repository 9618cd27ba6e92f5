"""Extract the trigrams that a text must contain to match a regular expression.

Based on Russ Cox, "Regular expression matching with a trigram index". Trigrams are ASCII with A-Z lowercased.
Constraints on non-ASCII characters are ignored, which only makes the query less selective.
"""

from re import _constants as syntax
from re import _parser as parser

# One state per path through the pattern so far: the required trigrams and a suffix of up to two characters.
_MatchStates = set[tuple[frozenset[str], str]]

_MAX_MATCH_STATES = 64
_MAX_CLASS_SIZE = 6


def build_trigram_query(pattern: str) -> list[list[str]]:
    """Return the required trigrams as an OR of AND clauses. An empty list means a full scan is needed."""
    parsed = parser.parse(pattern)
    if parsed.getwidth()[0] == 0:
        raise ValueError(f"The pattern {pattern!r} can match empty text")
    clauses = {trigrams for trigrams, _ in _visit_sequence(parsed, {(frozenset(), "")})}
    return sorted(
        sorted(clause)
        for clause in clauses
        if clause and not any(other < clause for other in clauses)
    )


def _visit_sequence(nodes: parser.SubPattern, states: _MatchStates) -> _MatchStates:
    for operator, operand in nodes:
        next_states = _visit_node(operator, operand, states)
        states = (
            next_states
            if len(next_states) <= _MAX_MATCH_STATES
            else _reset_suffixes(states)
        )
    return states


def _visit_node(operator: int, operand: object, states: _MatchStates) -> _MatchStates:
    match operator:
        case syntax.LITERAL:
            return _visit_char_class([(operator, operand)], states)
        case syntax.IN:
            return _visit_char_class(operand, states)
        case syntax.SUBPATTERN:
            return _visit_sequence(operand[-1], states)
        case syntax.BRANCH:
            return set().union(
                *(_visit_sequence(branch, states) for branch in operand[1])
            )
        case syntax.MAX_REPEAT | syntax.MIN_REPEAT | syntax.POSSESSIVE_REPEAT:
            return _visit_repeat(*operand, states)
        case syntax.AT | syntax.ASSERT | syntax.ASSERT_NOT:
            return states
    return _reset_suffixes(states)


def _visit_char_class(members: list[tuple], states: _MatchStates) -> _MatchStates:
    if len(members) > _MAX_CLASS_SIZE or any(
        kind != syntax.LITERAL or code > 127 for kind, code in members
    ):
        return _reset_suffixes(states)
    extended = (
        (trigrams, suffix + chr(code).lower())
        for trigrams, suffix in states
        for _, code in members
    )
    return {
        (trigrams | {suffix} if len(suffix) == 3 else trigrams, suffix[-2:])
        for trigrams, suffix in extended
    }


def _visit_repeat(
    min_count: int, max_count: int, body: parser.SubPattern, states: _MatchStates
) -> _MatchStates:
    # Unrolling the body three times yields every trigram that further repetitions would.
    n_unrolled = min(min_count, 3)
    for _ in range(n_unrolled):
        states = _visit_sequence(body, states)
    if max_count == n_unrolled:
        return states
    return (
        states | _visit_sequence(body, states)
        if max_count == n_unrolled + 1
        else _reset_suffixes(states)
    )


def _reset_suffixes(states: _MatchStates) -> _MatchStates:
    return {(trigrams, "") for trigrams, _ in states}
