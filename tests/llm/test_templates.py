"""Tests for chat template compilation and rendering. All chat turns are synthetic."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tradeloom.llm.chat_format import (
    CONTROL_STRINGS,
    default_template,
    escape,
    parse_turns,
    unescape,
)
from tradeloom.llm.template_compiler import Template, fold
from tradeloom.llm.template_syntax import (
    Constant,
    Output,
    TemplateError,
    Variable,
    parse,
)

MESSAGES = [
    {"role": "user", "content": " Hi "},
    {"role": "assistant", "content": "Hello"},
    {"role": "tool", "content": ""},
]
FRAGMENTS = [*CONTROL_STRINGS, "\\", "<", "[", "/s>", "INST]", "\n", "é", "{{ x }}"]
ADVERSARIAL_TEXTS = st.lists(st.sampled_from(FRAGMENTS)).map("".join)


def wrap_in_message_loop(body):
    return "{% for m in messages %}" + body + "{% endfor %}"


@pytest.mark.parametrize(
    ("body", "expected"),
    [
        ("{{ m.role[0] | upper ~ loop.index }}", "U1A2T3"),
        ("{{ '<' + m['content'] | trim + '>' }}", "<Hi><Hello><>"),
        ("{% if loop.first %}a{% elif not loop.last %}b{% else %}c{% endif %}", "abc"),
        (
            "{{ 'x' if m.role not in ['user', 'tool'] and loop.index0 % 2 == 1 else '-' }}",
            "-x-",
        ),
        ("{{ m.content or 'none' }}", " Hi Hellonone"),
        ("{% set left = loop.length - loop.index %} \n {{- left -}} {# gone #}", "210"),
        ("{{ '}}\\n' }}{ }", "}}\n{ }" * 3),
        ("{{ m.__class__ }}{{ m.role.upper }}{{ m.items }}{{ m.role[99] }}", ""),
    ],
)
def test_renders_statements_and_expressions(body, expected):
    assert Template(wrap_in_message_loop(body)).render(MESSAGES) == (expected, [])


@pytest.mark.parametrize(
    "source",
    [
        "no loop",
        wrap_in_message_loop(wrap_in_message_loop("")),
        wrap_in_message_loop("{{ m.role.upper() }}"),
        wrap_in_message_loop("{{ open }}"),
        wrap_in_message_loop("{{ m | eval }}"),
        wrap_in_message_loop("{% include 'file' %}"),
        wrap_in_message_loop("{% if m %}"),
        wrap_in_message_loop("{{ m %}"),
        wrap_in_message_loop("{{ 1 + }}"),
        wrap_in_message_loop("") + "{{ unclosed",
        wrap_in_message_loop("") + "{{ m }}",
    ],
)
def test_rejects_invalid_templates_at_compile_time(source):
    with pytest.raises(TemplateError):
        Template(source)


def test_constant_folding_leaves_only_runtime_expressions_unevaluated():
    tree = parse(
        "a{{ mark | upper ~ (1 + 2) }}{% if debug %}{{ dump }}{% else %}b{% endif %}{{ debug or name }}"
    )
    assert fold(tree, {"mark": "x", "debug": False}) == (
        Output(Constant("aX3b")),
        Output(Variable("name")),
    )


def test_rendered_parts_concatenate_to_full_conversation():
    template = Template(
        "{% set mark = ':' %}("
        + wrap_in_message_loop("{{ loop.index ~ mark ~ loop.last }}")
        + ")"
    )
    parts = (
        template.render(MESSAGES[:2], 0, 3)[0],
        template.render(MESSAGES[2:], 2, 3)[0],
    )
    assert parts == ("(1:False2:False", "3:True)")


def test_loss_spans_include_eos_only_when_enabled():
    (text, spans), (eos_text, eos_spans) = (
        default_template(loss_on_eos).render(MESSAGES[:2])
        for loss_on_eos in (False, True)
    )
    assert text == eos_text == "<s>[INST] Hi [/INST]Hello</s>"
    assert [text[slice(*span)] for span in spans + eos_spans] == ["Hello", "Hello</s>"]


@given(
    st.lists(
        st.tuples(
            st.sampled_from(["user", "assistant", "system"]) | ADVERSARIAL_TEXTS,
            ADVERSARIAL_TEXTS,
        )
    )
)
@settings(deadline=None, database=None)
def test_escaping_prevents_control_string_injection(turns):
    text, spans = default_template().render(
        [{"role": role, "content": content} for role, content in turns]
    )
    assert list(parse_turns(text)) == turns
    assert [unescape(text[start:end]) for start, end in spans] == [
        reply for role, reply in turns if role == "assistant"
    ]
    assert not any(
        control in escape(content)
        for _, content in turns
        for control in CONTROL_STRINGS
    )
