"""Default chat format (ChatML), with escaping so content and roles cannot inject turn markers."""

from __future__ import annotations

import re
from urllib.parse import quote, unquote

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>"

TEMPLATE = r"""
{%- for message in messages -%}
    {{ turn_start ~ message.role | escape_role ~ '\n' }}
    {%- if message.role == 'assistant' -%}
        {% generation %}{{ message.content | escape_markers }}{% endgeneration %}
    {%- else -%}
        {{ message.content | escape_markers }}
    {%- endif -%}
    {{ turn_end ~ '\n' }}
{%- endfor -%}
{%- if add_generation_prompt and closes -%}
    {{ turn_start ~ 'assistant\n' }}
{%- endif -%}
"""

CONSTANTS = {
    "turn_start": TURN_START,
    "turn_end": TURN_END,
    "add_generation_prompt": False,
}

_MARKER = re.compile(r"<(?=\\*\|)")
_ESCAPED_MARKER = re.compile(r"<\\(?=\\*\|)")


def escape_markers(text: str) -> str:
    """Insert an extra backslash between ``<`` and ``|`` so the result never contains ``<|``."""
    return _MARKER.sub(r"<\\", text)


def unescape_markers(text: str) -> str:
    """Undo ``escape_markers``."""
    return _ESCAPED_MARKER.sub("<", text)


def escape_role(role: str) -> str:
    """Percent-encode a role so it cannot contain a line break or start a marker."""
    return quote(role, safe="")


FILTERS = {"escape_markers": escape_markers, "escape_role": escape_role}


def parse_turns(text: str) -> list[tuple[str, str]]:
    """Parse text rendered by ``TEMPLATE`` into one ``(role, content)`` tuple per turn."""
    prefix, *turns = text.split(TURN_START)
    if prefix or not all(turn.endswith(f"{TURN_END}\n") for turn in turns):
        raise ValueError("the text is not a sequence of whole turns")
    parts = (turn.removesuffix(f"{TURN_END}\n").partition("\n") for turn in turns)
    return [(unquote(role), unescape_markers(content)) for role, _, content in parts]
