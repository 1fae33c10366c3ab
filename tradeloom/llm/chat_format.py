"""The default chat format, in which every turn round-trips losslessly."""

import re
from collections.abc import Iterator

from tradeloom.llm.template_compiler import Template

CONTROL_STRINGS = (
    "<s>",
    "</s>",
    "[INST]",
    "[/INST]",
    "[SYS]",
    "[/SYS]",
    "[ROLE]",
    "[/ROLE]",
    "[END]",
)

DEFAULT_TEMPLATE_SOURCE = """
{{- begin -}}
{%- for message in messages -%}
    {%- set text = message.content | escape -%}
    {%- if message.role == 'user' -%}
        [INST]{{ text }}[/INST]
    {%- elif message.role == 'system' -%}
        [SYS]{{ text }}[/SYS]
    {%- elif message.role == 'assistant' -%}
        {% generation %}{{ text }}{{ end if train_on_end else '' }}{% endgeneration %}{{ '' if train_on_end else end }}
    {%- else -%}
        [ROLE]{{ message.role | escape }}[/ROLE]{{ text }}[END]
    {%- endif -%}
{%- endfor -%}
"""

_CONTROL_PATTERN = "|".join(map(re.escape, CONTROL_STRINGS))
_ROLE_BY_END_MARKER = {"[/INST]": "user", "[/SYS]": "system", "</s>": "assistant"}


def default_template(train_on_end: bool = False) -> Template:
    """Return the default template. Its loss mask covers assistant messages, plus their end markers if ``train_on_end``."""
    return Template(
        DEFAULT_TEMPLATE_SOURCE,
        {"begin": "<s>", "end": "</s>", "train_on_end": train_on_end},
        {"escape": escape},
    )


def escape(text: str) -> str:
    """Insert a backslash after each backslash and after the first character of each control string."""
    return re.sub(rf"\\|(?={_CONTROL_PATTERN}).", r"\g<0>\\", text)


def unescape(text: str) -> str:
    """Remove the backslashes inserted by ``escape``."""
    return re.sub(r"\\(.)", r"\1", text)


def parse_turns(formatted: str) -> Iterator[tuple[str, str]]:
    """Yield the role and original text of each turn in a formatted conversation or conversation part."""
    segments = re.split(f"({_CONTROL_PATTERN})", formatted)
    role = ""
    for text, marker in zip(segments[::2], segments[1::2], strict=False):
        if marker == "[/ROLE]":
            role = unescape(text)
        elif marker == "[END]" or marker in _ROLE_BY_END_MARKER:
            yield _ROLE_BY_END_MARKER.get(marker, role), unescape(text)
