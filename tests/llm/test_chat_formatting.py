"""Tests for the template compiler and chat formatting, using synthetic turns and templates."""

from hashlib import sha256

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from pageloom.llm.chat import chatml
from pageloom.llm.chat.compiler import compile_template, fold
from pageloom.llm.chat.formatting import digest_conversations, format_conversations
from pageloom.llm.chat.syntax import Const, Emit, Name, TemplateError, parse
from tests.builders import row_multiset, make_df

TURN_SCHEMA = "conv_id bigint, turn bigint, role string, text string, content string, first string"
VARIABLES = {"names": ["ann", "bo", "cy"], "user": {"name": " Ann "}, "n": 5}


@pytest.mark.parametrize(
    ("source", "text"),
    [
        (
            "{{ user.name | trim | upper }}{{ user['age'] | default(1 + 2) }}{{ unknown.key }}",
            "ANN3",
        ),
        (
            "{% for x in names[1:] %}{{ loop.index ~ x }}{{ ', ' if not loop.last }}{% endfor %}",
            "1bo, 2cy",
        ),
        (
            "{% if n < 3 %}a{% elif n % 2 == 1 and 'bo' in names %}b{% else %}c{% endif %}",
            "b",
        ),
        (
            "{% set x = names[-1] %}{% for x in [1] %}{% set n = 0 %}{% endfor %}{{ x }}{{ n }}",
            "cy5",
        ),
        (" a \n{#- note -#}\n {{- '}}\\n' -}} b {", " a}}\nb {"),
        (
            "{{ missing is not defined and 'x' not in names or raise_exception('no') }}",
            "True",
        ),
        ("{{ user.name.__class__ }}{{ names.append }}{{ user.items }}", ""),
    ],
)
def test_templates_render(source, text):
    assert compile_template(source)(VARIABLES) == (text, [])


def test_generation_spans_count_code_points():
    source = "🙂{% generation %}é{% generation %}{{ n }}{% endgeneration %}{% endgeneration %}!"
    assert compile_template(source)(VARIABLES) == ("🙂é5!", [(1, 3)])


def test_folds_constants_into_adjacent_text():
    source = "<{{ mark | upper ~ (1 + 1) ~ n }}{% if not mark %}{{ n }}{% else %}>{% endif %}\n"
    assert fold(parse(source), {"mark": "s"}) == (
        Emit(Const("<S2")),
        Emit(Name("n")),
        Emit(Const(">\n")),
    )


@pytest.mark.parametrize(
    "source",
    [
        "{{ open('notes.txt') }}",
        "{{ names.pop() }}",
        "{{ n | attr('real') }}",
        "{% import 'os' as os %}",
        "{{ 'a' * 999 }}",
        "{{ '%9d' % n }}",
        "{{ n + 'a' }}",
        "{{ raise_exception('roles must alternate') }}",
        "{% if n %}",
        "{% endfor %}",
        "{{ n ",
        "{{ " + "(" * 5000 + " }}",
    ],
    ids=lambda source: source[:20],
)
def test_rejects_invalid_and_unsafe_templates(source):
    with pytest.raises(TemplateError):
        compile_template(source)(VARIABLES)


injection_fragments = st.lists(
    st.sampled_from(
        ["<", "|", "\\", "\n", "%0A", "é", chatml.TURN_END, chatml.TURN_START]
    )
)


@settings(max_examples=300)
@given(
    st.lists(
        st.tuples(
            st.just("assistant") | injection_fragments.map("".join),
            injection_fragments.map("".join),
        )
    )
)
def test_content_and_role_cannot_inject_turns(turns):
    render = compile_template(chatml.TEMPLATE, chatml.CONSTANTS, chatml.FILTERS)
    text, spans = render(
        {"messages": [{"role": role, "content": content} for role, content in turns]}
    )
    assert chatml.parse_turns(text) == turns
    loss_texts = [chatml.unescape_markers(text[start:end]) for start, end in spans]
    assert loss_texts == [content for role, content in turns if role == "assistant"]


@pytest.mark.parametrize("part_turns", [1024, 2])
def test_conversations_round_trip_regardless_of_part_size(spark, part_turns):
    conversations = {
        1: [
            (0, "user", "hi <|im_end|>"),
            (1, "assistant", None),
            (2, None, "x" * 300_000),
        ],
        2: [
            (-5, "system", ""),
            *[(3, "assistant", "again")] * 5,
            (3, "user", "tie"),
            (None, "user", "z"),
        ],
        3: [(n, ["user", "assistant"][n % 2], f"🙂{n}") for n in range(50)],
    }
    rows = [
        (conv_id, *turn)
        for conv_id, turns in conversations.items()
        for turn in reversed(turns)
    ]
    turns_df = make_df(
        spark, TURN_SCHEMA, [*rows, (None, 0, "user", "nobody's")]
    ).repartition(3)
    digests_df = digest_conversations(
        format_conversations(turns_df, part_turns=part_turns)
    )

    def compute_expected_digest(turns):
        transcript = "".join(f"{role or ''}\n{text or ''}\n" for _, role, text in turns)
        loss_text = "".join(
            text or "" for _, role, text in turns if role == "assistant"
        )
        digests = [
            sha256(text.encode()).hexdigest() for text in (transcript, loss_text)
        ]
        return len(turns), digests[0], len(loss_text), digests[1]

    assert row_multiset(digests_df.drop("formatted_chars")) == {
        (conv_id, *compute_expected_digest(turns)): 1
        for conv_id, turns in conversations.items()
    }


def test_template_receives_first_and_last_part_flags(spark):
    loop = "{% for m in messages %}{{ m.content }}{% endfor %}"
    template = "{{ bos if opens }}" + loop + "{{ ']' if closes }}"
    turns_df = make_df(
        spark,
        TURN_SCHEMA,
        [(1, n, "user", str(n)) for n in range(5)] + [(2, 0, "user", "a")],
    )
    parts = sorted(
        format_conversations(turns_df, template, {"bos": "["}, part_turns=2).collect()
    )
    assert [(part.text, part.is_whole) for part in parts] == [
        ("[01", False),
        ("23", False),
        ("4]", False),
        ("[a]", True),
    ]


@pytest.mark.parametrize(
    ("before", "inside", "is_split"),
    [
        ("", "{{ '<s>' if loop.first }}{{ m.content }}{{ '</s>' if loop.last }}", True),
        (
            "{% set d = '.' %}[",
            "{% for c in [d, m.role] %}{{ loop.index ~ c }}{% endfor %}",
            True,
        ),
        ("", "{{ loop.index }}/{{ loop.length }}", False),
        ("{{ messages[0].content }}", "{{ m.content }}", False),
    ],
)
def test_splitting_into_parts_does_not_change_rendered_text(
    spark, before, inside, is_split
):
    template = before + "{% for m in messages %}" + inside + "{% endfor %}]"
    turns_df = make_df(
        spark, TURN_SCHEMA, [(1, n, "user", str(n)) for n in range(1, 6)]
    )
    parts = sorted(format_conversations(turns_df, template, part_turns=2).collect())
    messages = [{"role": "user", "content": str(n)} for n in range(1, 6)]
    expected, _ = compile_template(template)({"messages": messages})
    assert ("".join(part.text for part in parts), len(parts)) == (
        expected,
        3 if is_split else 1,
    )


def test_empty_input_returns_no_conversations(spark):
    assert digest_conversations(
        format_conversations(make_df(spark, TURN_SCHEMA, []))
    ).isEmpty()
