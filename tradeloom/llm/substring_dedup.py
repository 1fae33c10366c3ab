"""Exact substring deduplication: remove long passages that occur more than once in a corpus.

Identical byte windows are adjacent in the corpus suffix array, but the full array is never built. Identical windows
also start in phrases that end with the same trigger, so the array partitions into one independent bucket per trigger:

1. Parse all texts and count the triggers in Spark. No duplicate window can start in a phrase with a unique trigger.
2. Extract each remaining candidate phrase with the text its windows cover, and shuffle it to its trigger's bucket.
3. Sort each bucket's suffixes within a single task using prefix-free parsing, and emit the unique windows.
4. Treat all other windows of the candidate phrases as duplicates.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_except,
    array_prepend,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    concat_ws,
    count,
    explode,
    expr,
    first,
    get,
    inline,
    length,
    lit,
    sequence,
    sort_array,
    struct,
    substring,
    transform,
    zip_with,
)

from tradeloom.llm.arrays import (
    strings_to_buffers,
    flatten_lists,
    parent_indices,
    batch_slices,
)
from tradeloom.llm.documents import (
    join_document_results,
    fingerprint,
    document_key,
    let,
    stage_table,
    sanitize_text,
)
from tradeloom.llm.prefix_free_parsing import PrefixFreeParser
from tradeloom.llm.tasks import map_batches
from tradeloom.operators.joins import lookup_join

_PHRASES_PER_BATCH = 2048

# Group each text's phrases into segments of this many bytes, so row size is bounded regardless of text length.
_SEGMENT_BYTES = 2**18


def remove_repeated_passages(
    documents: DataFrame, min_bytes: int = 200, bucket_size: int = 2048
) -> DataFrame:
    """Remove every substring of at least ``min_bytes`` bytes that occurs more than once, within or across documents.

    All occurrences are removed, including the first. They are detected on the original input and may overlap, but
    never span documents. Adds ``n_bytes``; ``removed_spans``, the ``start`` and exclusive ``end`` of each maximal
    removed byte range; and ``kept_bytes``, the remaining bytes. A removal may split a multi-byte character, so
    ``kept_bytes`` is not necessarily valid UTF-8.

    Null text is treated as empty, and text shorter than ``min_bytes`` is unchanged. Ids are ignored: a duplicate row
    counts as another occurrence of its text. Skewed triggers, with more than ``bucket_size`` phrases, are exploded
    into individual windows and counted by Spark instead of being sorted in one task. ``bucket_size`` does not affect
    the result.
    """
    if min_bytes < 2:
        raise ValueError("A passage has at least two bytes.")
    parser = PrefixFreeParser(min_bytes)
    candidates = stage_table(
        _find_candidate_phrases(documents, parser, bucket_size), "suspect-phrases"
    )
    unique_bounds = _find_unique_bucketed_windows(
        _extract_contexts(documents, candidates, min_bytes, crowded=False), parser
    )
    unique_bounds = unique_bounds.union(
        _find_unique_skewed_windows(
            _extract_contexts(documents, candidates, min_bytes, crowded=True), min_bytes
        )
    )

    # Unique window ranges lie within candidate ranges. Shared boundaries cancel in pairs, so the remaining
    # boundaries delimit the duplicate windows.
    starts = col("phrases.start")
    ends = zip_with("phrases.start", "phrases.count", lambda start, n: start + n)
    outer_bounds = concat(array_except(starts, ends), array_except(ends, starts))
    candidate_bounds = candidates.select(
        "document", explode(outer_bounds).alias("border")
    )
    bounds = (
        candidate_bounds.union(unique_bounds)
        .groupBy("document", "border")
        .count()
        .filter("count % 2 = 1")
    )
    duplicates = bounds.groupBy("document").agg(
        sort_array(collect_list("border")).alias("borders")
    )
    duplicates = duplicates.select(
        "document", _covered_spans(col("borders"), min_bytes).alias("spans")
    )
    return join_document_results(
        documents,
        duplicates,
        lambda row: _remove_spans(coalesce(row["spans"], array())),
    )


def _text_bytes() -> Column:
    return sanitize_text().cast("binary")


def _find_candidate_phrases(
    documents: DataFrame, parser: PrefixFreeParser, bucket_size: int
) -> DataFrame:
    """Collect the ``phrases`` with a repeated trigger for each document segment.

    Each phrase represents ``count`` consecutive windows beginning at byte offset ``start``.
    """

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row_indices, starts, counts, triggers = parser.phrases(
                *strings_to_buffers(batch["bytes"])
            )
            columns = (
                batch["document"].take(row_indices),
                starts.astype(np.int32),
                counts.astype(np.int32),
                triggers,
            )
            yield pa.record_batch(
                list(columns), names=["document", "start", "count", "trigger"]
            )

    texts = documents.select(document_key(), _text_bytes().alias("bytes"))
    schema = f"document {texts.schema['document'].dataType.simpleString()}, start int, count int, trigger long"
    phrases = map_batches(texts, parse_batches, schema)
    repeated_triggers = phrases.groupBy("trigger").count().filter("count > 1")
    repeated_triggers = repeated_triggers.select(
        "trigger", (col("count") > bucket_size).alias("crowded")
    )
    candidates = lookup_join(phrases, repeated_triggers, ["trigger"], "inner")
    segments = candidates.groupBy(
        "document", expr(f"start DIV {_SEGMENT_BYTES}").alias("segment")
    )
    return segments.agg(
        collect_set(struct("start", "count", "trigger", "crowded")).alias("phrases")
    )


def _extract_contexts(
    documents: DataFrame, candidates: DataFrame, window_size: int, crowded: bool
) -> DataFrame:
    """Return candidate phrases with their ``context``, the bytes covered by their windows.

    ``crowded`` selects phrases with skewed triggers if true, and all other phrases if false.
    """

    def add_context(data: Column, phrase: Column) -> Column:
        return phrase.withField(
            "context",
            substring(data, phrase["start"] + 1, phrase["count"] + window_size - 1),
        )

    joined = documents.select(document_key(), "text").join(candidates, "document")
    phrases = F.filter("phrases", lambda phrase: phrase["crowded"] == crowded)
    contexts = let(
        _text_bytes(),
        lambda data: transform(phrases, lambda phrase: add_context(data, phrase)),
    )
    return joined.select("document", inline(contexts))


def _find_unique_bucketed_windows(
    contexts: DataFrame, parser: PrefixFreeParser
) -> DataFrame:
    """Return the boundaries of unique window ranges for triggers whose phrases fit in one bucket."""

    def search_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for batch_slice in batch_slices(
                flatten_lists(batch["members"])[1], _PHRASES_PER_BATCH
            ):
                yield from _search_buckets(batch["members"][batch_slice], parser)

    members = contexts.select(
        "trigger", struct("document", "start", "context").alias("member")
    )
    buckets = (
        members.repartition("trigger")
        .groupBy("trigger")
        .agg(collect_list("member").alias("members"))
    )
    return map_batches(
        buckets,
        search_batches,
        f"document {contexts.schema['document'].dataType.simpleString()}, border int",
    )


def _search_buckets(
    buckets: pa.ListArray, parser: PrefixFreeParser
) -> Iterator[pa.RecordBatch]:
    """Yield the boundaries of unique window ranges in a batch of buckets.

    Contexts are deduplicated before sorting, and buckets containing only duplicated contexts are skipped.
    """
    members, bucket_offsets = flatten_lists(buckets)
    context_ids = members.field("context").dictionary_encode().indices.to_numpy()
    _, first_indices, counts = np.unique(
        context_ids, return_index=True, return_counts=True
    )
    bucket_ids = parent_indices(bucket_offsets)[first_indices]
    needs_sort = np.isin(bucket_ids, bucket_ids[counts == 1])
    if not needs_sort.any():
        return
    members = members.take(first_indices[needs_sort])
    is_unique_context = counts[needs_sort] == 1

    data, offsets = strings_to_buffers(members.field("context"))
    is_unique_window = parser.unique_windows(data, offsets) & np.repeat(
        is_unique_context, np.diff(offsets)
    )
    bounds = np.flatnonzero(np.diff(is_unique_window, prepend=False))
    member_indices = np.searchsorted(offsets, bounds, "right") - 1
    doc_offsets = (
        members.field("start").to_numpy()[member_indices]
        + bounds
        - offsets[member_indices]
    )
    yield pa.record_batch(
        {
            "document": members.field("document").take(member_indices),
            "border": doc_offsets.astype(np.int32),
        }
    )


def _find_unique_skewed_windows(contexts: DataFrame, window_size: int) -> DataFrame:
    """Return the boundaries of unique windows for skewed triggers.

    Partial aggregation combines identical contexts and windows before each shuffle.
    """
    location_aggs = [
        first(name).alias(name) for name in ("doc_id", "text_hash", "start")
    ]
    contexts = contexts.select("context", "document.*", "start")
    context_counts = contexts.groupBy("context").agg(
        count("*").alias("copies"), *location_aggs
    )
    windows = context_counts.withColumn(
        "shift", explode(sequence(lit(0), length("context") - window_size))
    )
    window_hash = fingerprint(substring("context", col("shift") + 1, window_size))
    windows = windows.withColumns(
        {"content": window_hash, "start": col("start") + col("shift")}
    )
    unique_windows = (
        windows.groupBy("content")
        .agg(F.sum("copies").alias("copies"), *location_aggs)
        .filter("copies = 1")
    )
    return unique_windows.select(
        struct("doc_id", "text_hash"), explode(array("start", expr("start + 1")))
    )


def _covered_spans(bounds: Column, window_size: int) -> Column:
    """Convert the sorted boundaries of window start ranges into the merged byte spans those windows cover."""

    def has_gap_before(i: Column) -> Column:
        return coalesce(get(bounds, i) - get(bounds, i - 1) >= window_size, lit(True))

    starts = F.filter(bounds, lambda _, i: (i % 2 == 0) & has_gap_before(i))
    ends = F.filter(bounds, lambda _, i: (i % 2 == 1) & has_gap_before(i + 1))
    return zip_with(
        starts,
        ends,
        lambda start, end: struct(
            start.alias("start"), (end + window_size - 1).alias("end")
        ),
    )


def _remove_spans(spans: Column) -> Column:
    def build_result(data: Column) -> Column:
        starts = array_prepend(spans["end"], 0)
        ends = array_append(spans["start"], length(data))
        # concat_ws only accepts strings. The casts neither validate nor modify the bytes.
        fragments = zip_with(
            starts,
            ends,
            lambda start, end: substring(data, start + 1, end - start).cast("string"),
        )
        return struct(
            length(data).cast("long").alias("n_bytes"),
            spans.alias("removed_spans"),
            concat_ws("", fragments).cast("binary").alias("kept_bytes"),
        )

    return let(_text_bytes(), build_result)
