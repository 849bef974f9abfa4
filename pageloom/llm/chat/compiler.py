"""Compile a chat template by constant-folding its AST and converting each node to a closure.

Templates are sandboxed by construction. They only see strings, numbers, lists and dictionaries, dot
notation looks up keys and never attributes, and calls are restricted to ``_FUNCTIONS``. Template
source is never evaluated as Python, and loops only iterate over input lists or list literals.
"""

from __future__ import annotations

import json
import operator
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass, field

from pageloom.llm.chat.syntax import (
    Call,
    Const,
    Emit,
    For,
    Generation,
    If,
    Name,
    Set,
    TemplateError,
    parse,
)

# Guards against exponential growth, e.g. a template that repeatedly doubles a string.
_MAX_VALUE_LENGTH = 1 << 28

Renderer = Callable[[Mapping[str, object]], tuple[str, list[tuple[int, int]]]]


def _to_text(value: object) -> str:
    return "" if value is None else str(value)


def _add(left, right):
    if isinstance(left, str | list) and len(left) + len(right) > _MAX_VALUE_LENGTH:
        raise TemplateError("a value has grown too long")
    return left + right


def _get_item(value: object, key: object) -> object:
    """Return ``value[key]`` for a dictionary, list or string, or ``None`` if it does not exist."""
    if isinstance(value, dict):
        return value.get(key)
    is_indexable = isinstance(value, str | list) and isinstance(key, int)
    return value[key] if is_indexable and -len(value) <= key < len(value) else None


def _raise_template_error(message: object) -> None:
    raise TemplateError(_to_text(message))


_FUNCTIONS = {
    "==": operator.eq,
    "!=": operator.ne,
    "<": operator.lt,
    "<=": operator.le,
    ">": operator.gt,
    ">=": operator.ge,
    "not": operator.not_,
    "in": lambda value, values: value in values,
    "+": _add,
    "-": operator.sub,
    "%": lambda left, right: operator.index(left) % right,
    "~": lambda left, right: _add(_to_text(left), _to_text(right)),
    "[]": _get_item,
    "[:]": lambda value, start, end: value[start:end],
    "[,]": lambda *values: list(values),
    "is defined": lambda value: value is not None,
    "is none": lambda value: value is None,
    "is string": lambda value: isinstance(value, str),
    "capitalize": lambda value: _to_text(value).capitalize(),
    "default": lambda value, fallback: fallback if value is None else value,
    "length": len,
    "lower": lambda value: _to_text(value).lower(),
    "raise_exception": _raise_template_error,
    "tojson": lambda value: json.dumps(value, ensure_ascii=False),
    "trim": lambda value: _to_text(value).strip(),
    "upper": lambda value: _to_text(value).upper(),
}
_EVALUATION_ERRORS = (TypeError, KeyError, ZeroDivisionError)


def compile_template(
    source: str | tuple,
    constants: Mapping[str, object] | None = None,
    filters: Mapping[str, Callable] | None = None,
) -> Renderer:
    """Compile a template into a function that returns the rendered text and ``generation`` spans.

    ``source`` is a template string or its parsed statements. ``constants`` are variables known at
    compile time, and ``filters`` are additional pure functions. Span offsets are in code points.
    Undefined variables evaluate to ``None``, which renders as an empty string.
    """
    functions = {**_FUNCTIONS, **(filters or {})}
    try:
        body = parse(source) if isinstance(source, str) else source
        run = _compile_block(fold(body, constants or {}, functions), functions)
    except RecursionError:
        raise TemplateError("the template is nested too deeply") from None

    def render(variables: Mapping[str, object]) -> tuple[str, list[tuple[int, int]]]:
        output = _OutputBuffer()
        try:
            run(dict(variables), output)
        except _EVALUATION_ERRORS as error:
            raise TemplateError(f"the template failed: {error}") from error
        return "".join(output.pieces), output.spans

    return render


def fold(
    body: tuple, constants: Mapping[str, object], functions: Mapping = _FUNCTIONS
) -> tuple:
    """Fold constant expressions, eliminate dead branches and merge adjacent literal text."""

    def fold_expression(node: object) -> object:
        match node:
            case Name(name) if name in constants:
                return Const(constants[name])
            case Call(function, arguments):
                return _constant_fold_call(
                    Call(function, tuple(map(fold_expression, arguments))), functions
                )
        return node

    def fold_statement(node: object) -> Iterator[object]:
        match node:
            case For(name) | Set(name) if name in constants:
                raise TemplateError(f"{name} is a constant and cannot be assigned")
            case Emit(Call("~", operands)):
                for operand in operands:
                    yield from fold_statement(Emit(operand))
            case Emit(expression):
                yield Emit(fold_expression(expression))
            case If(test, then, otherwise):
                if isinstance(test := fold_expression(test), Const):
                    yield from fold_block(then if test.value else otherwise)
                else:
                    yield If(test, fold_block(then), fold_block(otherwise))
            case For(name, items, inner_body):
                yield For(name, fold_expression(items), fold_block(inner_body))
            case Set(name, expression):
                yield Set(name, fold_expression(expression))
            case Generation(inner_body):
                yield Generation(fold_block(inner_body))

    def fold_block(nodes: tuple) -> tuple:
        folded = []
        for node in (statement for node in nodes for statement in fold_statement(node)):
            match folded[-1:], node:
                case _, Emit(Const("" | None)):
                    pass
                case [Emit(Const(previous))], Emit(Const(current)):
                    folded[-1] = Emit(Const(_to_text(previous) + _to_text(current)))
                case _:
                    folded.append(node)
        return tuple(folded)

    return fold_block(body)


def _constant_fold_call(call: Call, functions: Mapping) -> object:
    match call:
        case Call("if", (Const(test), then, otherwise)):
            return then if test else otherwise
        case Call("and", (Const(left), right)):
            return right if left else Const(left)
        case Call("or", (Const(left), right)):
            return Const(left) if left else right
        case Call("if" | "and" | "or"):
            return call
        case Call(name) if name not in functions:
            raise TemplateError(f"a template may not use {name!r}")
        case Call(name, arguments) if all(
            isinstance(argument, Const) for argument in arguments
        ):
            try:
                return Const(
                    functions[name](*(argument.value for argument in arguments))
                )
            except (TemplateError, *_EVALUATION_ERRORS):
                # Defer the error to render time, since the call may be in a branch that never runs.
                return call
    return call


@dataclass
class _OutputBuffer:
    pieces: list[str] = field(default_factory=list)
    spans: list[tuple[int, int]] = field(default_factory=list)
    length: int = 0


def _compile_expression(node: object, functions: Mapping) -> Callable[[dict], object]:
    match node:
        case Const(value):
            return lambda scope: value
        case Name(name):
            return lambda scope: scope.get(name)
    arguments = [
        _compile_expression(argument, functions) for argument in node.arguments
    ]
    match node.function, arguments:
        case "if", [test, then, otherwise]:
            return lambda scope: then(scope) if test(scope) else otherwise(scope)
        case "and", [left, right]:
            return lambda scope: left(scope) and right(scope)
        case "or", [left, right]:
            return lambda scope: left(scope) or right(scope)
    function = functions[node.function]
    return lambda scope: function(*[argument(scope) for argument in arguments])


def _compile_block(
    body: tuple, functions: Mapping
) -> Callable[[dict, _OutputBuffer], None]:
    statements = [_compile_statement(node, functions) for node in body]

    def run(scope: dict, output: _OutputBuffer) -> None:
        for statement in statements:
            statement(scope, output)

    return run


def _compile_statement(
    node: object, functions: Mapping
) -> Callable[[dict, _OutputBuffer], None]:
    match node:
        case Emit(value):
            value = _compile_expression(value, functions)

            def run(scope: dict, output: _OutputBuffer) -> None:
                text = _to_text(value(scope))
                output.pieces.append(text)
                output.length += len(text)

        case If(test, then, otherwise):
            test = _compile_expression(test, functions)
            then = _compile_block(then, functions)
            otherwise = _compile_block(otherwise, functions)

            def run(scope: dict, output: _OutputBuffer) -> None:
                (then if test(scope) else otherwise)(scope, output)

        case For(name, items, body):
            items, body = _compile_expression(items, functions), _compile_block(
                body, functions
            )

            def run(scope: dict, output: _OutputBuffer) -> None:
                values = items(scope) or []
                for index, value in enumerate(values):
                    loop = {"index0": index, "index": index + 1, "length": len(values)}
                    loop |= {"first": index == 0, "last": index == len(values) - 1}
                    body({**scope, name: value, "loop": loop}, output)

        case Set(name, value):
            value = _compile_expression(value, functions)

            def run(scope: dict, output: _OutputBuffer) -> None:
                scope[name] = value(scope)

        case Generation(body):
            body = _compile_block(body, functions)

            def run(scope: dict, output: _OutputBuffer) -> None:
                start = output.length
                span_index = len(output.spans)
                body(scope, output)
                output.spans[span_index:] = [(start, output.length)]

    return run
