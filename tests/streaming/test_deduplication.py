from collections import Counter, defaultdict
from datetime import timedelta

from pyspark.sql.functions import col

from tests.support.compare import assert_same_rows, collect_rows, run_sql
from tests.support.rows import at, message, make_trade
from tests.support.streams import drain, run_with_crash_recovery
from tradeloom.functions.dates import EPOCH
from tradeloom.plans import streams
from tradeloom.plans.common_sql import MESSAGES_CTES
from tradeloom.streaming.deduplication import (
    start_message_deduplication,
    start_trade_deduplication,
)


def test_keeps_one_source_row_per_trade_id(spark, data_dir):
    deduplicated_rows = collect_rows(streams.stream_deduplicate(spark, data_dir))
    source_rows = collect_rows(
        run_sql("FROM trades WHERE trim(transaction_id, ' ') <> ''", data_dir)
    )
    assert set(deduplicated_rows) <= set(source_rows)
    assert sorted(row[0] for row in deduplicated_rows) == sorted(
        {row[0] for row in source_rows}
    )


def test_keeps_first_occurrence_across_restarts(spark, inbox, runner, output):
    batches = [["a", " ", None], ["a", "b", "b"], ["a", "b", "A"]]
    deliveries = (
        inbox.deliver(
            "trades",
            [
                make_trade(transaction_id=trade_id, price_per_unit=batch_index)
                for trade_id in trade_ids
            ],
        )
        for batch_index, trade_ids in enumerate(batches)
    )
    run_with_crash_recovery(
        deliveries,
        runner,
        lambda data: start_trade_deduplication(data.stream("trades"), output, runner),
    )
    deduplicated_df = spark.read.parquet(output).select(
        "transaction_id", "price_per_unit"
    )
    assert_same_rows(deduplicated_df, [("a", 0), ("b", 1), ("A", 2)])


def test_emits_every_value_and_drops_duplicates_within_window(spark, data_dir):
    deduplicated_rows = collect_rows(streams.stream_deduplicate_recent(spark, data_dir))
    sql = f"WITH {MESSAGES_CTES} SELECT * EXCLUDE (msg_key) FROM messages WHERE msg_value <> ''"
    source_rows = collect_rows(run_sql(sql, data_dir))
    assert len(set(deduplicated_rows)) == len(deduplicated_rows) and set(
        deduplicated_rows
    ) <= set(source_rows)

    timestamps_by_value = defaultdict(list)
    output_counts = Counter(value for *_, value in deduplicated_rows)
    for *_, timestamp, value in source_rows:
        timestamps_by_value[value].append(timestamp)
    for value, timestamps in timestamps_by_value.items():
        assert (
            output_counts[value] == 1
            if max(timestamps) - min(timestamps) < timedelta(hours=1)
            else output_counts[value] >= 1
        )


def test_messages_with_epoch_timestamps_are_not_dropped(spark, inbox):
    messages = [
        message(offset, value, msg_timestamp=EPOCH)
        for offset, value in enumerate("aab")
    ]
    deduplicated_df = streams.stream_deduplicate_recent(
        spark, inbox.deliver("topic_messages", messages).path
    )
    assert_same_rows(deduplicated_df.select("msg_value"), [("a",), ("b",)])


def test_state_persists_across_restarts_and_evicts_expired_values(
    spark, inbox, runner, output
):
    state_sizes = []
    for offset, (minute, value) in enumerate(
        [(0, "a"), (59, "a"), (600, "b"), (1200, "c"), (1800, "a")]
    ):
        data = inbox.deliver(
            "topic_messages", [message(offset, value, msg_timestamp=at(minutes=minute))]
        )
        query = start_message_deduplication(
            data.topic(), output, runner, clock=col("msg_timestamp")
        )
        drain(query)
        state_sizes.append(query.lastProgress["stateOperators"][0]["numRowsTotal"])
    assert_same_rows(
        spark.read.parquet(output).select("msg_offset"), [(0,), (2,), (3,), (4,)]
    )
    assert max(state_sizes) == 2


def test_producer_clock_skew_does_not_drop_other_messages(spark, inbox, runner, output):
    for offset, (day, value) in enumerate(
        [(0, "a"), (5, "ahead"), (0, "a"), (0, "new"), (0, "new")]
    ):
        data = inbox.deliver(
            "topic_messages", [message(offset, value, msg_timestamp=at(day))]
        )
        drain(start_message_deduplication(data.topic(), output, runner))
    assert_same_rows(
        spark.read.parquet(output).select("msg_offset"), [(0,), (1,), (3,)]
    )
