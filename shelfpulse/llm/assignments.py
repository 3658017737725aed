"""Extract name-value pairs from text containing any mix of source code, configuration and prose."""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

Span = tuple[int, int]

# The text preceding a value: an XML element, a setter, a directive, or a name and an operator.
_ASSIGNMENT_TARGET = re.compile(
    r"""
      <(?P<element>[A-Za-z_][\w.:-]*)>(?=[^<>\s]+</(?P=element)>)
    | (?<![\w$])set(?P<setter>[A-Z_]\w*)\([ \t]*
    | (?:\#define|ENV)[ \t]+(?P<directive>\w+)[ \t]+(?![ \t=])
    | (?<![\w$.-])-{0,2}(?P<name>[A-Za-z_$][\w$.-]*)(?:\\*["'])?\]?[ \t]*
      (?::[ \t]*&?[A-Za-z][\w.\[\]]*[ \t]+(?==))?
      (?P<operator>:=|=>|<-|=(?!=)|:(?![:/]))(?P<gap>[ \t]*)
    """,
    re.VERBOSE | re.ASCII,
)
# One operand: a quoted string, a shell-style variable, or a bare word. Quotes are escaped
# when code or JSON is embedded in another string.
_OPERAND = re.compile(
    r"""
      [rbuf]{0,2}(?P<quote>"{3}|'{3}|\\*["'`])(?P<quoted>(?:\\.|[^\\\n])*?)(?P=quote)
    | \$\{(?P<variable>[\w.]+)\}
    | (?P<bare>[^\s"'`,;()\[\]{}<>&]+)(?P<call>[(\[])?
    """,
    re.VERBOSE,
)
_CONCAT_OPERATOR = re.compile(r"""[ \t]*(?:\+|\|\||\.\.?(?=[ \t]))\s*|[ \t]*(?=["'])""")
_BEFORE_LAST_WORD = re.compile(r"(?:.*\W)?")
_INTERPOLATED = re.compile(r"\$?\{([\w.]+)\}|\$(\w+)")
_IDENTIFIER = re.compile(r"\$?[A-Za-z_][A-Za-z_.]*\d?")


class Assignment(NamedTuple):
    """An assigned name, its literal spans, and the indices of earlier assignments it references."""

    name: str
    literals: list[Span]
    uses: list[int]


def parse_assignments(text: str) -> list[Assignment]:
    """Return all assignments in order, resolving each variable to its most recent assignment."""
    assignments: list[Assignment] = []
    symbol_table: dict[str, int] = {}
    position = 0
    while target := _ASSIGNMENT_TARGET.search(text, position):
        name = (
            target["name"]
            or target["element"]
            or target["setter"]
            or target["directive"]
        )
        # Code puts spaces around operators and quotes its literals; configuration may not.
        is_code = bool(target["setter"] or target["gap"] and target["operator"] != ":")
        literals = []
        references = []
        position = target.end()
        for operand in _iter_operands(text, position):
            if operand["call"]:
                # A call is not a constant, and only its last word can still match as a setter.
                if position == operand.start():
                    position = _BEFORE_LAST_WORD.match(
                        text, *operand.span("bare")
                    ).end()
                break
            variables, literal = _resolve_operand(operand, symbol_table, is_code)
            references += [
                symbol_table[var] for var in variables if var in symbol_table
            ]
            literals += [literal] if literal else []
            # Rescan quoted strings, since connection strings contain nested assignments.
            position = position if operand["quote"] else operand.end()
        symbol_table[_normalize_variable_name(name)] = len(assignments)
        assignments.append(Assignment(name, literals, references))
    return assignments


def _iter_operands(text: str, position: int) -> Iterator[re.Match]:
    """Yield the operands of the concatenation starting at ``position``."""
    while operand := _OPERAND.match(text, position):
        yield operand
        operator = _CONCAT_OPERATOR.match(text, operand.end())
        if not operator:
            return
        position = operator.end()


def _resolve_operand(
    operand: re.Match, symbol_table: dict[str, int], is_code: bool
) -> tuple[list[str], Span | None]:
    """Return the variables an operand references and the span of its literal, if any."""
    if operand["variable"]:
        return [_normalize_variable_name(operand["variable"])], None
    if operand["quote"]:
        content = operand["quoted"]
        variables = [
            _normalize_variable_name(braced or plain)
            for braced, plain in _INTERPOLATED.findall(content)
        ]
        return variables, (
            operand.span("quoted") if _INTERPOLATED.sub("", content) else None
        )
    token = operand["bare"]
    if (
        _normalize_variable_name(token) in symbol_table
        or (is_code or token[0] == "$")
        and _IDENTIFIER.fullmatch(token)
    ):
        return [_normalize_variable_name(token)], None
    return [], operand.span("bare")


def _normalize_variable_name(name: str) -> str:
    return name.lstrip("$").removeprefix("self.").removeprefix("this.")
