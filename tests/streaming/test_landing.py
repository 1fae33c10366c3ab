from dataclasses import replace
from datetime import timedelta
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col, raise_error, when

from tests.support.compare import (
    assert_matches_sql,
    assert_same_rows,
    list_data_files,
    collect_rows,
)
from tests.support.rows import (
    at,
    make_df,
    line,
    message,
    day_at,
    make_trade,
    make_trade_id,
)
from tests.support.streams import FlakyTopic, drain, run_with_crash_recovery
from tradeloom.functions.text import parse_time
from tradeloom.plans import ingest_sql
from tradeloom.sources.landing import LandingFolder
from tradeloom.sources.tables import ConnectorTable
from tradeloom.sources.warehouse import TRANSACTIONS
from tradeloom.streaming import landing
from tradeloom.streaming.runner import await_all
from tradeloom.streaming.warehouse_load import append_new_trades, start_warehouse_load


@pytest.fixture
def deliveries(inbox, awkward_dir):
    return inbox.in_thirds(awkward_dir, "topic_messages")


def test_csv_landing_writes_records_exactly_once(
    spark, deliveries, runner, output, awkward_dir
):
    run_with_crash_recovery(
        deliveries,
        runner,
        lambda data: landing.start_csv_landing(data.topic(), output, runner),
    )
    landed_df = LandingFolder(spark, output).read()
    parsed_df = landed_df.withColumn(
        "transaction_date", parse_time(col("transaction_date"))
    )
    assert_matches_sql(parsed_df, ingest_sql.TOPIC_TO_PARTITIONED_CSV, awkward_dir)


def test_running_landing_job_writes_headerless_csv_partitioned_by_date_and_region(
    inbox, runner, output
):
    topic = inbox.deliver("topic_messages", [message(0, line())]).topic()
    interval_runner = replace(runner, interval=timedelta(milliseconds=100))
    (query,) = landing.start_csv_landing(topic, output, interval_runner, console=False)
    query.processAllAvailable()
    inbox.deliver("topic_messages", [message(1, "")])
    query.processAllAvailable()
    query.stop()

    csv_by_partition = {
        str(file.parent.relative_to(output)): file.read_text()
        for file in Path(output).rglob("*.csv")
    }
    timestamp = "2025-01-06 00:00:00"
    assert csv_by_partition == {
        "trade_date=2025-01-06/region_id=r1": f"{make_trade_id(0)},{timestamp}.000000,s1,10,20,stock,buy,2,{timestamp},,{timestamp},,\n",
        "trade_date=1970-01-01/region_id=__HIVE_DEFAULT_PARTITION__": ",1970-01-01 00:00:00.000000,,,,,,,,,,,\n",
    }


def test_raw_archive_writes_messages_exactly_once(
    spark, deliveries, runner, output, awkward_dir
):
    run_with_crash_recovery(
        deliveries,
        runner,
        lambda data: landing.start_raw_archive(data.topic(), output, runner),
    )
    assert_matches_sql(
        spark.read.parquet(output), ingest_sql.TOPIC_TO_RAW_TABLE, awkward_dir
    )


@pytest.mark.parametrize(
    "external", [False, True], ids=["own table", "through a connector"]
)
def test_warehouse_load_deduplicates_resends_and_replays(
    spark, deliveries, runner, warehouse, output, awkward_dir, external
):
    table = (
        ConnectorTable(spark, "orc", {"path": output})
        if external
        else warehouse.table(TRANSACTIONS)
    )
    table.append(make_df(spark, []))
    target = table if external else warehouse
    run_with_crash_recovery(
        deliveries,
        runner,
        lambda data: start_warehouse_load(data.topic(), target, runner),
    )
    assert_matches_sql(table.read(), ingest_sql.TOPIC_TO_WAREHOUSE, awkward_dir)


def test_retry_after_partial_append_inserts_only_missing_trades(spark, warehouse):
    trades = [
        make_trade(),
        make_trade(price_per_unit=3),
        make_trade(transaction_date=None),
    ]
    table = warehouse.table(TRANSACTIONS)
    table.append(make_df(spark, trades[1:]))
    append_new_trades(make_df(spark, trades * 2), warehouse)
    assert_same_rows(table.read(), make_df(spark, trades))


def test_small_files_are_compacted_and_sorted_by_trade_time(spark, warehouse):
    table = warehouse.table(TRANSACTIONS)
    file_counts = []
    for minute in (4, 0, 3, 1, 2):
        append_new_trades(
            make_df(spark, [make_trade(transaction_date=at(minutes=minute))]),
            warehouse,
            many_files=3,
        )
        file_counts.append(len(list_data_files(table, day_at(0))))
    assert file_counts == [1, 2, 1, 2, 1]
    assert collect_rows(table.read().select("transaction_date")) == [
        (at(minutes=minute),) for minute in range(5)
    ]


def test_console_sink_prints_untruncated_values_without_fetching_full_batch(
    inbox, runner, capsys
):
    long_value = "x" * 300
    topic = inbox.deliver(
        "topic_messages", [message(offset, long_value) for offset in range(5000)]
    ).topic()
    overfetch_guard = when(
        col("msg_offset") > 4000,
        raise_error("made-up failure for rows that must not be fetched"),
    )
    drain(
        runner.show(
            topic.subscribe().select(
                overfetch_guard.otherwise(col("msg_value").cast("string"))
            )
        )
    )
    assert capsys.readouterr().out.count(long_value) == 20


def test_console_sink_failure_does_not_stop_csv_landing(
    spark, inbox, runner, output, monkeypatch
):
    monkeypatch.setattr(type(spark.range(0)), "show", lambda *_, **__: 1 / 0)
    drain(
        landing.start_csv_landing(
            inbox.deliver("topic_messages", [message(0, line())]).topic(),
            output,
            runner,
        )
    )
    assert LandingFolder(spark, output).read().count() == 1


def test_tail_starts_at_timestamp_and_resumes_by_offset_per_partition(
    spark, inbox, runner, output
):
    def make_message(partition, offset, day):
        return message(offset, "text", partition_id=partition, msg_timestamp=at(day))

    def start_query(data):
        return landing.start_tail(data.topic(), at(5), runner, output)

    drain(
        start_query(
            inbox.deliver(
                "topic_messages",
                [
                    make_message(0, 1, 4),
                    make_message(0, 2, 5),
                    make_message(0, 3, 1),
                    make_message(1, 7, 4),
                ],
            )
        )
    )
    drain(
        start_query(
            inbox.deliver(
                "topic_messages", [make_message(0, 4, 2), make_message(1, 8, 6)]
            )
        )
    )
    assert_same_rows(
        spark.read.parquet(output).drop("msg_value"), [(0, 2), (0, 3), (0, 4), (1, 8)]
    )


def test_fan_out_sinks_fail_and_recover_independently(
    spark, deliveries, runner, output, awkward
):
    job = landing.FanOut(spark, output)
    topic = next(deliveries).topic()
    drain(job.start(topic, runner))
    count_before_failure = job.read("table").count()
    list(deliveries)

    failing_queries = job.start(FlakyTopic(topic, failures=1), runner, sinks=["table"])
    with pytest.raises(StreamingQueryException, match="made-up outage"):
        await_all(
            failing_queries + job.start(topic, runner, sinks=["csv"]), independent=True
        )
    assert (job.read("csv").count(), job.read("table").count()) == (
        awkward.topic().read().count(),
        count_before_failure,
    )

    drain(job.start(topic, runner))
    assert_same_rows(job.read("table"), job.read("csv"))


def test_query_failure_stops_other_queries_in_job(inbox, runner, output):
    messages = inbox.deliver("topic_messages", [message(0, "text")]).topic().subscribe()
    interval_runner = replace(runner, interval=timedelta(seconds=1))
    healthy_query = interval_runner.append("healthy", messages, output)
    with pytest.raises(StreamingQueryException, match="made-up failure"):
        await_all(
            [
                healthy_query,
                interval_runner.show(
                    messages.select(raise_error("made-up failure").cast("string"))
                ),
            ]
        )
    assert not healthy_query.isActive
