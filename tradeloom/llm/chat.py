"""Format conversations as training texts with a loss mask."""

from collections.abc import Iterable, Iterator
from hashlib import sha256
from itertools import batched, groupby

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    collect_list,
    expr,
    octet_length,
    row_number,
    sort_array,
    struct,
)

from tradeloom.llm.chat_format import default_template, parse_turns, unescape
from tradeloom.llm.documents import add_struct_columns, sanitize_text
from tradeloom.llm.tasks import make_batch_udf, map_batches
from tradeloom.llm.template_compiler import Template

_SPAN = pa.struct([("start", pa.int32()), ("end", pa.int32())])
_RENDERED = pa.struct([("text", pa.string()), ("loss_spans", pa.list_(_SPAN))])

_DIGEST_COLUMNS = {
    "conv_id": "long",
    "n_turns": "long",
    "turns_sha256": "string",
    "loss_chars": "long",
    "loss_sha256": "string",
    "formatted_chars": "long",
}


def format_conversations(
    turns: DataFrame,
    template: Template | None = None,
    part_turns: int = 1024,
    part_bytes: int = 8 * 2**20,
) -> DataFrame:
    """Render rows of ``conv_id``, ``turn``, ``role`` and ``text``, passed to the template as ``role`` and ``content``.

    Returns ``conv_id``, ``first_turn``, the formatted ``text`` and its ``loss_spans``, in code points with exclusive
    ends. A conversation normally produces one row. One that exceeds ``part_turns`` turn numbers or ``part_bytes`` is
    rendered in parts across tasks. To reassemble it, concatenate the parts in order of ``first_turn``, the number of
    turns preceding each part.

    Turns are ordered by number with nulls last, then by role and text. A null role or text is treated as empty,
    duplicate rows are kept as separate turns, and rows with a null ``conv_id`` form one conversation. Other columns
    are ignored, and empty input produces empty output.
    """
    template = template or default_template()

    def render(parts: pa.StructArray) -> pa.Array:
        return pa.array(
            [template.render(**part) for part in parts.to_pylist()], _RENDERED
        )

    result_schema = "text string, loss_spans array<struct<start: int, end: int>>"
    part = struct("messages", col("first_turn").alias("first"), "total")
    rendered = make_batch_udf(turns.sparkSession, render, result_schema)(part)
    formatted = add_struct_columns(
        _split_conversations(turns, part_turns, part_bytes), rendered
    )
    return formatted.select("conv_id", "first_turn", "text", "loss_spans")


def audit_conversations(formatted: DataFrame) -> DataFrame:
    """Parse conversations in the default format and compute digests for reconciliation with the source.

    Returns, per ``conv_id``: ``n_turns``; ``turns_sha256``, over the role, newline, text and newline of each turn;
    ``loss_chars`` and ``loss_sha256`` of the unescaped text under the loss mask; and ``formatted_chars``.
    Hashing is sequential, so each conversation streams through a single task, one part at a time.
    """

    def digest_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = (part for batch in batches for part in batch.to_pylist())
        rows = (
            (conv_id, *_compute_digests(conv_parts))
            for conv_id, conv_parts in groupby(parts, lambda part: part["conv_id"])
        )
        row_type = pa.struct(
            [
                (name, "int64" if dtype == "long" else dtype)
                for name, dtype in _DIGEST_COLUMNS.items()
            ]
        )
        for row_batch in batched(rows, 4096):
            yield pa.RecordBatch.from_struct_array(pa.array(row_batch, row_type))

    ordered = formatted.repartition("conv_id").sortWithinPartitions(
        "conv_id", "first_turn"
    )
    return map_batches(
        ordered, digest_partition, ", ".join(map(" ".join, _DIGEST_COLUMNS.items()))
    )


def _split_conversations(
    turns: DataFrame, part_turns: int, part_bytes: int
) -> DataFrame:
    """Split conversations into parts, each with its ``messages``, ``first_turn`` and the conversation's ``total`` turns.

    Texts are shuffled by turn number bucket. Only a conversation's per-bucket counts go to a single task.
    """
    bucket = struct("conv_id", expr(f"turn DIV {part_turns}").alias("number")).alias(
        "stretch"
    )
    message = struct(
        sanitize_text("role").alias("role"), sanitize_text().alias("content")
    ).alias("message")
    turns = turns.select(bucket, "turn", message)

    conv_window = Window.partitionBy("stretch.conv_id")
    running_count = F.sum("count").over(
        conv_window.orderBy(asc_nulls_last("stretch.number"))
    )
    bucket_counts = turns.groupBy("stretch").count()
    bucket_counts = bucket_counts.withColumns(
        {
            "before": running_count - col("count"),
            "total": F.sum("count").over(conv_window),
        }
    )

    bucket_window = (
        Window.partitionBy("stretch")
        .orderBy("turn", "message")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    size = octet_length("message.role") + octet_length("message.content")
    numbered = turns.withColumns(
        {
            "at": row_number().over(bucket_window) - 1,
            "bytes": F.sum(size).over(bucket_window) - size,
        }
    )
    parts = numbered.groupBy(
        "stretch", expr(f"at DIV {part_turns} + bytes DIV {part_bytes}")
    ).agg(
        F.min("at").alias("at"),
        sort_array(collect_list(struct("at", "message")))["message"].alias("messages"),
    )
    first_turn = (col("before") + col("at")).alias("first_turn")
    return parts.join(bucket_counts, "stretch").select(
        "stretch.conv_id", first_turn, "total", "messages"
    )


def _compute_digests(parts: Iterable[dict]) -> tuple:
    turns_hash, loss_hash = sha256(), sha256()
    n_turns = loss_chars = formatted_chars = 0
    for part in parts:
        formatted_chars += len(part["text"])
        for role, text in parse_turns(part["text"]):
            turns_hash.update(f"{role}\n{text}\n".encode())
            n_turns += 1
        for span in part["loss_spans"]:
            text = unescape(part["text"][span["start"] : span["end"]])
            loss_hash.update(text.encode())
            loss_chars += len(text)
    return (
        n_turns,
        turns_hash.hexdigest(),
        loss_chars,
        loss_hash.hexdigest(),
        formatted_chars,
    )
