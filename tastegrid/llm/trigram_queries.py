"""Derive the trigrams that a text must contain to match a regular expression.

The analysis follows Cox, "Regular Expression Matching with a Trigram Index" (2012). It is conservative, so index
lookups have no false negatives. Trigrams are lower-case ASCII to support both case-sensitive and insensitive rules.
"""

import re
from dataclasses import dataclass
from re import _constants as codes
from re import _parser as parser

# A subpattern is tracked as an exact set of strings as long as it can match at most this many.
MAX_EXACT_STRINGS = 16
# Java syntax that Python would parse differently: quoting, vertical whitespace, and nested or intersected classes.
JAVA_ONLY_SYNTAX = re.compile(r"\\[Qv0]|&&|(?<!\\)\[(?:\\.|[^\]\\])*\[")


@dataclass(frozen=True)
class Query:
    """A boolean query over ``parts``: AND if ``needs_all``, otherwise OR. Each part is a trigram or a subquery."""

    needs_all: bool
    parts: tuple["Query | str", ...]

    @property
    def trigrams(self) -> set[str]:
        return set().union(
            *({part} if isinstance(part, str) else part.trigrams for part in self.parts)
        )


MATCH_ALL = Query(True, ())


def build_trigram_query(pattern: str) -> Query:
    """Return a query satisfied by every text matching ``pattern``, or ``MATCH_ALL`` if no required trigram is found."""
    if JAVA_ONLY_SYNTAX.search(pattern):
        return MATCH_ALL
    try:
        return _as_query(_analyse_sequence(parser.parse(pattern)))
    except re.error:
        return MATCH_ALL


def _analyse_sequence(nodes) -> set[str] | Query:
    """Return the exact set of strings that the concatenated nodes can match if it is small, otherwise a query."""
    required, strings = [], {""}
    for opcode, argument in nodes:
        node_result = _analyse_node(opcode, argument)
        if isinstance(node_result, Query):
            required += [_as_query(strings), node_result]
            strings = {""}
        elif len(strings) * len(node_result) > MAX_EXACT_STRINGS:
            required.append(_as_query(strings))
            strings = node_result
        else:
            strings = {prefix + suffix for prefix in strings for suffix in node_result}
    return _all_of([*required, _as_query(strings)]) if required else strings


def _analyse_node(opcode, argument) -> set[str] | Query:
    match opcode:
        case codes.LITERAL:
            return {chr(argument).lower()} if argument < 128 else MATCH_ALL
        case codes.RANGE if argument[1] - argument[0] < MAX_EXACT_STRINGS:
            return _merge_alternatives(
                [
                    _analyse_node(codes.LITERAL, code_point)
                    for code_point in range(argument[0], argument[1] + 1)
                ]
            )
        case codes.IN:
            return _merge_alternatives([_analyse_node(*member) for member in argument])
        case codes.BRANCH:
            return _merge_alternatives(
                [_analyse_sequence(branch) for branch in argument[1]]
            )
        case codes.SUBPATTERN:
            return _analyse_sequence(argument[-1])
        case codes.ATOMIC_GROUP:
            return _analyse_sequence(argument)
        case codes.AT | codes.ASSERT | codes.ASSERT_NOT:
            return {""}
        case codes.MAX_REPEAT | codes.MIN_REPEAT | codes.POSSESSIVE_REPEAT:
            min_repeats, max_repeats, body = argument
            if (min_repeats, max_repeats) == (0, 1):
                return _merge_alternatives([{""}, _analyse_sequence(body)])
            required = _analyse_sequence(list(body) * min(min_repeats, 3))
            return required if min_repeats == max_repeats <= 3 else _as_query(required)
    return MATCH_ALL


def _merge_alternatives(alternatives: list[set[str] | Query]) -> set[str] | Query:
    if (
        all(isinstance(alt, set) for alt in alternatives)
        and len(strings := set().union(*alternatives)) <= MAX_EXACT_STRINGS
    ):
        return strings
    return _any_of([_as_query(alt) for alt in alternatives])


def _as_query(result: set[str] | Query) -> Query:
    if isinstance(result, Query):
        return result
    return _any_of(
        [
            _all_of([string[i : i + 3] for i in range(len(string) - 2)])
            for string in sorted(result)
        ]
    )


def _all_of(parts: list[Query | str]) -> Query:
    flattened = (
        operand
        for part in parts
        for operand in (part.parts if _is_conjunction(part) else [part])
    )
    distinct = tuple(dict.fromkeys(flattened))
    return (
        distinct[0]
        if len(distinct) == 1 and isinstance(distinct[0], Query)
        else Query(True, distinct)
    )


def _any_of(alternatives: list[Query]) -> Query:
    """Build an OR query, dropping alternatives whose requirements are a strict superset of another's (absorption)."""
    clauses = {
        frozenset(alt.parts if alt.needs_all else [alt]): alt for alt in alternatives
    }
    minimal = [
        alt
        for clause, alt in clauses.items()
        if not any(other < clause for other in clauses)
    ]
    return minimal[0] if len(minimal) == 1 else Query(False, tuple(minimal))


def _is_conjunction(part: Query | str) -> bool:
    return isinstance(part, Query) and part.needs_all
