"""Rewrite a template so that rendering a conversation in parts produces identical text.

A template is splittable if it reads ``messages`` only in a single top-level loop and uses no
properties of that loop other than ``first`` and ``last``. Output before the loop is then emitted
only by the first part (``opens``), and output after it only by the last part (``closes``).
"""

from __future__ import annotations

from dataclasses import fields, replace

from pageloom.llm.chat.syntax import Call, Const, For, If, Name, Set

_LOOP_BOUNDARY_VARS = {"first": Name("opens"), "last": Name("closes")}
_RESERVED_NAMES = ("messages", "loop", "opens", "closes")


class _NotSplittableError(Exception):
    """Raised when a template needs more of the conversation than a single part contains."""


def rewrite_for_parts(body: tuple) -> tuple | None:
    """Return the statements that render one part, or ``None`` if the template is not splittable."""
    for index, node in enumerate(body):
        if (
            isinstance(node, For)
            and node.items == Name("messages")
            and node.name not in _RESERVED_NAMES
        ):
            try:
                return (
                    *_guard_output(
                        _LOOP_BOUNDARY_VARS["first"],
                        _rewrite_node(body[:index], in_loop=False),
                    ),
                    replace(node, body=_rewrite_node(node.body, in_loop=True)),
                    *_guard_output(
                        _LOOP_BOUNDARY_VARS["last"],
                        _rewrite_node(body[index + 1 :], in_loop=False),
                    ),
                )
            except _NotSplittableError:
                return None
    return None


def _rewrite_node(node: object, in_loop: bool) -> object:
    """Rewrite ``loop.first`` and ``loop.last`` to refer to the whole conversation, not the part."""
    match node:
        case tuple():
            return tuple(_rewrite_node(item, in_loop) for item in node)
        case str() | Const():
            return node
        case Call("[]", (Name("loop"), Const("first" | "last" as boundary))) if in_loop:
            return Call("and", (node, _LOOP_BOUNDARY_VARS[boundary]))
        case Name(name) if name == "messages" or (name == "loop" and in_loop):
            raise _NotSplittableError
        case For(name) | Set(name) if name in _RESERVED_NAMES:
            raise _NotSplittableError
        case For(name, items, inner_body):
            return For(
                name,
                _rewrite_node(items, in_loop),
                _rewrite_node(inner_body, in_loop=False),
            )
    return type(node)(
        *(_rewrite_node(getattr(node, field.name), in_loop) for field in fields(node))
    )


def _guard_output(condition: Name, body: tuple) -> tuple:
    """Make the statements emit output only if ``condition`` is true. Assignments still run."""

    def guard_statement(node: object) -> object:
        match node:
            case Set():
                return node
            case If(test, then, otherwise):
                return If(
                    test,
                    _guard_output(condition, then),
                    _guard_output(condition, otherwise),
                )
        return If(condition, (node,), ())

    return tuple(map(guard_statement, body))
