"""Convert a regular expression to a query over the trigrams that a matching text must contain.

This follows Cox, "Regular Expression Matching with a Trigram Index" (2012). A query may produce
false positives, but never false negatives. Trigrams are lowercase ASCII.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from re import _parser as syntax
from typing import NamedTuple

# A subpattern that can match more strings than this is treated as matching anything.
_MAX_STRINGS = 12
# Syntax that differs between Java, which runs the patterns, and Python, which parses them here.
_AMBIGUOUS = re.compile(r"&&|\[[^\]]*\[|\\[\]v0-9]|\(\?[a-zA-Z-]*[uUx]")


class AllOf(NamedTuple):
    """Matches if all terms match. With no terms, it always matches."""

    terms: frozenset[Query]
    operator: str = "AND"


class AnyOf(NamedTuple):
    """Matches if at least one term matches."""

    terms: frozenset[Query]
    operator: str = "OR"


Query = str | AllOf | AnyOf
MATCH_ALL = AllOf(frozenset())


def build_trigram_query(pattern: str) -> Query:
    """Build the trigram query for `pattern`, or `MATCH_ALL` if no constraint can be inferred."""
    if _AMBIGUOUS.search(pattern):
        return MATCH_ALL
    try:
        return _required_trigrams(syntax.parse(pattern))
    except re.error:
        return MATCH_ALL


def trigrams_in(query: Query) -> set[str]:
    """Return all trigrams referenced by a query."""
    return (
        {query}
        if isinstance(query, str)
        else set().union(*map(trigrams_in, query.terms))
    )


def _required_trigrams(sequence: Iterable) -> Query:
    terms, strings = [], {""}
    for node in _flatten_groups(sequence):
        node_strings = _expand_node(node)
        if node_strings and len(strings) * len(node_strings) <= _MAX_STRINGS:
            strings = {prefix + suffix for prefix in strings for suffix in node_strings}
            continue
        terms.append(_strings_to_query(strings))
        strings = node_strings or {""}
        match node:
            case syntax.BRANCH, (_, branches) if not node_strings:
                terms.append(_any(map(_required_trigrams, branches)))
            case syntax.MAX_REPEAT | syntax.MIN_REPEAT | syntax.POSSESSIVE_REPEAT, (
                min_count,
                _,
                body,
            ):
                terms.append(_required_trigrams(list(body) * min(min_count, 3)))
    return _all([*terms, _strings_to_query(strings)])


def _expand_node(node: tuple) -> set[str] | None:
    """Return the lowercased strings a node can match, or None unless they are a small ASCII set."""
    match node:
        case syntax.LITERAL, code if code < 128:
            options = [{chr(code).lower()}]
        case syntax.RANGE, (low, high) if high < 128:
            options = [{chr(code).lower() for code in range(low, high + 1)}]
        case syntax.AT | syntax.ASSERT | syntax.ASSERT_NOT, _:
            options = [{""}]
        case syntax.IN, members:
            options = list(map(_expand_node, members))
        case syntax.BRANCH, (_, branches):
            options = list(map(_expand_sequence, branches))
        case syntax.MAX_REPEAT | syntax.MIN_REPEAT, (min_count, max_count, body) if (
            max_count <= 3
        ):
            options = [
                _expand_sequence(list(body) * n)
                for n in range(min_count, max_count + 1)
            ]
        case _:
            return None
    strings = set().union(*options) if all(options) else set()
    return strings if 0 < len(strings) <= _MAX_STRINGS else None


def _expand_sequence(sequence: Iterable) -> set[str] | None:
    strings = {""}
    for node_strings in map(_expand_node, _flatten_groups(sequence)):
        if not node_strings or len(strings) * len(node_strings) > _MAX_STRINGS:
            return None
        strings = {prefix + suffix for prefix in strings for suffix in node_strings}
    return strings


def _flatten_groups(sequence: Iterable) -> Iterator[tuple]:
    for opcode, value in sequence:
        if opcode is syntax.SUBPATTERN:
            yield from _flatten_groups(value[-1])
        else:
            yield opcode, value


def _strings_to_query(strings: set[str]) -> Query:
    return _any(_all(text[i : i + 3] for i in range(len(text) - 2)) for text in strings)


def _all(terms: Iterable[Query]) -> Query:
    required = frozenset(terms) - {MATCH_ALL}
    return next(iter(required)) if len(required) == 1 else AllOf(required)


def _any(terms: Iterable[Query]) -> Query:
    alternatives = frozenset(terms)
    if MATCH_ALL in alternatives:
        return MATCH_ALL
    return next(iter(alternatives)) if len(alternatives) == 1 else AnyOf(alternatives)
