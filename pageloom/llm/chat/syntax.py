"""AST nodes and parser for chat templates.

The language is the subset of Jinja that chat templates use: ``{{ value }}``, ``{# comments #}``,
the ``for``, ``if``, ``set`` and ``generation`` statements, and ``-`` inside a tag to strip adjacent
whitespace. Every operator, subscript, filter and test is parsed into a ``Call`` that refers to its
function by name.
"""

from __future__ import annotations

import ast
import re
from collections import deque
from dataclasses import dataclass


class TemplateError(ValueError):
    """Raised when a template is malformed, violates the sandbox or rejects a conversation."""


@dataclass(frozen=True)
class Const:
    value: object


@dataclass(frozen=True)
class Name:
    name: str


@dataclass(frozen=True)
class Call:
    function: str
    arguments: tuple


@dataclass(frozen=True)
class Emit:
    value: object


@dataclass(frozen=True)
class If:
    test: object
    then: tuple
    otherwise: tuple


@dataclass(frozen=True)
class For:
    name: str
    items: object
    body: tuple


@dataclass(frozen=True)
class Set:
    name: str
    value: object


@dataclass(frozen=True)
class Generation:
    body: tuple


_STRING_PATTERN = r"""'(?:[^'\\]|\\.)*'|"(?:[^"\\]|\\.)*\""""
_TAG_BODY_PATTERN = rf"""(?:{_STRING_PATTERN}|[^'"])*?"""
_TAG_RE = re.compile(
    rf"(\{{\{{{_TAG_BODY_PATTERN}\}}\}}|\{{%{_TAG_BODY_PATTERN}%\}}|\{{#.*?#\}})",
    re.DOTALL,
)
_TOKEN_RE = re.compile(rf"{_STRING_PATTERN}|\w+|[=!<>]=|\S", re.DOTALL)
_LITERALS = {"true": True, "false": False, "none": None}
# Binary operators from lowest to highest precedence; ``not`` is between ``and`` and comparisons.
_PRECEDENCE_LEVELS = (
    ("or",),
    ("and",),
    ("==", "!=", "<", "<=", ">", ">=", "in"),
    ("+", "-"),
    ("~",),
    ("%",),
)


def parse(source: str) -> tuple:
    """Parse a template into a tuple of statement nodes."""
    chunks, segments = _TAG_RE.split(source), deque()
    for index, chunk in enumerate(chunks):
        if index % 2:
            if chunk[1] != "#":
                tag_body = chunk[2:-2].removeprefix("-").removesuffix("-")
                segments.append(
                    _TagParser(
                        ["emit"] * (chunk[1] == "{") + _TOKEN_RE.findall(tag_body),
                        chunk,
                    )
                )
            continue
        if unclosed_tag := re.search(r"\{[{%#]", chunk):
            raise TemplateError(
                f"a tag is never closed: {chunk[unclosed_tag.start() :][:40]!r}"
            )
        if index and chunks[index - 1][-3] == "-":
            chunk = chunk.lstrip()
        if index + 1 < len(chunks) and chunks[index + 1][2] == "-":
            chunk = chunk.rstrip()
        segments.append(chunk)
    return _parse_statements(segments, ())[0]


def _parse_statements(
    segments: deque, end_tokens: tuple[str, ...]
) -> tuple[tuple, _TagParser | None]:
    """Parse until a tag starts with one of ``end_tokens``; return the statements and that tag."""
    body = []
    while segments:
        segment = segments.popleft()
        if isinstance(segment, str):
            body.append(Emit(Const(segment)))
        elif segment.peek() in end_tokens:
            return tuple(body), segment
        else:
            body.append(_parse_statement(segment, segments))
    if end_tokens:
        raise TemplateError(f"the template ends before {end_tokens[-1]}")
    return tuple(body), None


def _parse_statement(tag: _TagParser, segments: deque) -> object:
    if tag.accept("emit"):
        return Emit(tag.rest())
    if tag.accept("if"):
        return _parse_if_branches(tag.rest(), segments)
    if tag.accept("for"):
        return For(
            tag.name(then="in"), tag.rest(), _parse_statements(segments, ("endfor",))[0]
        )
    if tag.accept("set"):
        return Set(tag.name(then="="), tag.rest())
    if tag.accept("generation") and not tag.peek():
        return Generation(_parse_statements(segments, ("endgeneration",))[0])
    raise tag.error("a statement")


def _parse_if_branches(test: object, segments: deque) -> If:
    then, end_tag = _parse_statements(segments, ("elif", "else", "endif"))
    if end_tag.accept("elif"):
        return If(test, then, (_parse_if_branches(end_tag.rest(), segments),))
    return If(
        test,
        then,
        _parse_statements(segments, ("endif",))[0] if end_tag.accept("else") else (),
    )


class _TagParser:
    """Recursive descent parser for the tokens of a single tag."""

    def __init__(self, tokens: list[str], source: str) -> None:
        self.tokens, self.source = deque(tokens), source

    def peek(self) -> str:
        return self.tokens[0] if self.tokens else ""

    def accept(self, *choices: str) -> str | None:
        return self.tokens.popleft() if self.peek() in choices else None

    def expect(self, token: str) -> None:
        if not self.accept(token):
            raise self.error(repr(token))

    def error(self, expected: str) -> TemplateError:
        return TemplateError(
            f"expected {expected} at {self.peek() or 'the end'} in {self.source}"
        )

    def name(self, then: str | None = None) -> str:
        if not self.peek().isidentifier():
            raise self.error("a name")
        name = self.tokens.popleft()
        if then:
            self.expect(then)
        return name

    def rest(self) -> object:
        """Parse the remaining tokens as a single expression."""
        value = self.expression()
        if self.tokens:
            raise self.error("the end of the tag")
        return value

    def expression(self) -> object:
        value = self.binary(0)
        if not self.accept("if"):
            return value
        test = self.binary(0)
        return Call(
            "if",
            (test, value, self.expression() if self.accept("else") else Const(None)),
        )

    def binary(self, level: int) -> object:
        if level == len(_PRECEDENCE_LEVELS):
            return self.postfix(self.atom())
        is_comparison = "in" in _PRECEDENCE_LEVELS[level]
        if is_comparison and self.accept("not"):
            return Call("not", (self.binary(level),))
        value = self.binary(level + 1)
        while operator := self.accept(*_PRECEDENCE_LEVELS[level]):
            value = Call(operator, (value, self.binary(level + 1)))
        if is_comparison and self.accept("not"):
            self.expect("in")
            return Call("not", (Call("in", (value, self.binary(level + 1))),))
        return value

    def postfix(self, value: object) -> object:
        while operator := self.accept(".", "[", "|", "is"):
            if operator == ".":
                value = Call("[]", (value, Const(self.name())))
            elif operator == "[":
                value = self.subscript(value)
            elif operator == "|":
                value = Call(
                    self.name(),
                    (value, *(self.listed(")") if self.accept("(") else ())),
                )
            elif self.accept("not"):
                value = Call("not", (Call(f"is {self.name()}", (value,)),))
            else:
                value = Call(f"is {self.name()}", (value,))
        return value

    def subscript(self, value: object) -> Call:
        bounds = [Const(None) if self.peek() == ":" else self.expression()]
        if self.accept(":"):
            bounds.append(Const(None) if self.peek() == "]" else self.expression())
        self.expect("]")
        return Call("[]" if len(bounds) == 1 else "[:]", (value, *bounds))

    def atom(self) -> object:
        token = self.peek()
        if self.accept("("):
            value = self.expression()
            self.expect(")")
            return value
        if self.accept("["):
            return Call("[,]", self.listed("]"))
        if self.accept("-"):
            return Call("-", (Const(0), self.atom()))
        if token.isdecimal():
            return Const(int(self.tokens.popleft()))
        if token[:1] in ("'", '"'):
            return Const(ast.literal_eval(self.tokens.popleft().replace("\n", r"\n")))
        if token.lower() in _LITERALS:
            return Const(_LITERALS[self.tokens.popleft().lower()])
        name = self.name()
        return Call(name, self.listed(")")) if self.accept("(") else Name(name)

    def listed(self, end_token: str) -> tuple:
        values = []
        while not self.accept(end_token):
            if values:
                self.expect(",")
            values.append(self.expression())
        return tuple(values)
