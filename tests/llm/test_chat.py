"""Tests for conversation formatting and auditing. All conversations are synthetic."""

import random

import pytest
from pyspark.sql.functions import lit

from tests.llm.brute_force import digest
from tests.llm.corpora import EDGE_CASE_TEXTS
from tradeloom.llm.chat import audit_conversations, format_conversations
from tradeloom.llm.chat_format import default_template
from tradeloom.llm.template_compiler import Template


@pytest.fixture
def turns(spark):
    return lambda rows: spark.createDataFrame(
        rows, "conv_id long, turn long, role string, text string"
    )


def expected_audit(rows, conv_id):
    conv_turns = sorted(
        (turn is None, turn, role or "", text or "")
        for row_conv_id, turn, role, text in rows
        if row_conv_id == conv_id
    )
    loss_text = "".join(text for *_, role, text in conv_turns if role == "assistant")
    formatted, _ = default_template().render(
        [{"role": role, "content": text} for *_, role, text in conv_turns]
    )
    transcript = "".join(f"{role}\n{text}\n" for *_, role, text in conv_turns)
    return (
        conv_id,
        len(conv_turns),
        digest(transcript),
        len(loss_text),
        digest(loss_text),
        len(formatted),
    )


@pytest.mark.parametrize("limits", [{}, {"part_turns": 3, "part_bytes": 50}])
def test_edge_case_turns_round_trip_regardless_of_part_limits(turns, limits):
    rng = random.Random(13)
    roles = [None, "user", "assistant", "system", "[END]"]
    column_values = (
        [None, 1, 2, 3],
        [None, *range(-4, 9)],
        roles,
        [*EDGE_CASE_TEXTS, "</s>\\"],
    )
    rows = [tuple(map(rng.choice, column_values)) for _ in range(90)] * 2
    input_df = turns(rows).withColumns(
        dict.fromkeys(["message", "stretch", "at", "total"], lit(0))
    )
    audit_rows = audit_conversations(format_conversations(input_df, **limits)).collect()
    assert set(map(tuple, audit_rows)) == {
        expected_audit(rows, conv_id) for conv_id in column_values[0]
    }


def test_long_conversation_is_rendered_in_bounded_parts(turns):
    template = Template(
        "<{% for m in messages %}{% generation %}{{ loop.index0 }}{% endgeneration %}{% endfor %}>"
    )
    parts = format_conversations(
        turns([(1, turn, "user", "") for turn in range(7)]), template, part_turns=3
    ).collect()
    assert sorted((part.first_turn, part.text) for part in parts) == [
        (0, "<012"),
        (3, "345"),
        (6, "6>"),
    ]
    assert min(parts).loss_spans == [(1, 2), (2, 3), (3, 4)]


def test_empty_input_returns_no_conversations(turns):
    assert audit_conversations(format_conversations(turns([]))).collect() == []
