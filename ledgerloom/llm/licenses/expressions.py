"""Licence expressions such as `(MIT OR GPL-2.0 WITH Classpath-exception-2.0) AND CC-BY-4.0`."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

# A higher number binds more tightly.
_PRECEDENCE = {"OR": 1, "AND": 2, "WITH": 3}
_TOKEN_PATTERN = re.compile(
    r"[ \t]*([()]|[A-Za-z0-9](?:[A-Za-z0-9.:-]*[A-Za-z0-9])?\+?)"
)


def to_postfix(text: str) -> list[str] | None:
    """Convert the expression at the start of `text` to postfix, or return None if it is malformed.

    Parsing stops at the end of the line or at anything that cannot continue the expression, such as prose or a
    comment terminator. Operators are case-insensitive. The shunting-yard algorithm is iterative, so parentheses
    can nest to any depth.
    """
    postfix: list[str] = []
    operator_stack: list[str] = []
    depth, expects_operand = 0, True
    for token in _tokenize(text):
        operator = token.upper()
        if expects_operand and (operator in _PRECEDENCE or token == ")"):
            return None
        if expects_operand and token == "(":
            operator_stack.append(token)
            depth += 1
        elif expects_operand:
            postfix.append(token)
            expects_operand = False
        elif operator in _PRECEDENCE:
            while (
                operator_stack
                and _PRECEDENCE.get(operator_stack[-1], 0) >= _PRECEDENCE[operator]
            ):
                postfix.append(operator_stack.pop())
            operator_stack.append(operator)
            expects_operand = True
        elif token == ")" and depth:
            postfix.extend(iter(operator_stack.pop, "("))
            depth -= 1
        else:
            break
    postfix.extend(reversed(operator_stack))
    return (
        None
        if expects_operand or depth or not _has_valid_with_clauses(postfix)
        else postfix
    )


def extract_license_ids(postfix: list[str]) -> list[str]:
    """Return the licence identifiers in an expression, excluding exception identifiers."""
    return [
        token
        for token, next_token in zip(postfix, [*postfix[1:], ""])
        if token not in _PRECEDENCE and next_token != "WITH"
    ]


def evaluate_postfix(
    postfix: list[str], score_fn: Callable[[str, str], float]
) -> float:
    """Score an expression using `score_fn(licence, exception)`, taking the maximum for OR and the minimum for AND."""
    stack: list[float] = []
    for i, token in enumerate(postfix):
        if token == "WITH":
            stack[-2:] = [score_fn(postfix[i - 2], postfix[i - 1])]
        elif token in _PRECEDENCE:
            stack[-2:] = [max(stack[-2:]) if token == "OR" else min(stack[-2:])]
        else:
            stack.append(score_fn(token, ""))
    return stack[0]


def _tokenize(text: str) -> Iterator[str]:
    pos = 0
    while match := _TOKEN_PATTERN.match(text, pos):
        yield match[1]
        pos = match.end()


def _has_valid_with_clauses(postfix: list[str]) -> bool:
    """Check that every WITH joins a single licence to a single exception, with no compound operands."""
    operands = (
        operand
        for i, token in enumerate(postfix)
        if token == "WITH"
        for operand in postfix[i - 2 : i]
    )
    return _PRECEDENCE.keys().isdisjoint(operands)
