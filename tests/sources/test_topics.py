"""Tests for topics. The Kafka tests check connector options and column mappings without a broker."""

from tests.support.compare import assert_same_rows, collect_rows
from tests.support.rows import at, make_df, message, messages
from tradeloom.operators.delivery import delivery_report
from tradeloom.schemas import BINARY, INT, LONG, MESSAGES, STRING, TIMESTAMP, schema
from tradeloom.session import get_core_count
from tradeloom.sources.topics import FolderTopic, from_kafka, open_topic


def test_offsets_are_contiguous_across_publish_calls(spark, output):
    topic = FolderTopic(spark, output)
    topic.publish(messages(spark, "a", "b", None).repartition(2))
    FolderTopic(spark, output, "other").publish(messages(spark, "elsewhere"))
    topic.publish(messages(spark, "a", "", "c", "d").repartition(3))

    assert_same_rows(
        topic.read().select("msg_value"),
        [(b"a",), (b"b",), (None,), (b"a",), (b"",), (b"c",), (b"d",)],
    )
    assert topic.read().select("partition_id", "msg_offset").distinct().count() == 7
    assert set(
        collect_rows(
            delivery_report(topic.read()).select("first_offset", "missing_offsets")
        )
    ) == {(0, 0)}


def test_kafka_url_maps_to_source_options(spark):
    topic = open_topic(
        spark, "kafka://one.invalid:9092,two.invalid:9092/providerlog?minPartitions=64"
    )
    assert topic.source_options() == {
        "kafka.bootstrap.servers": "one.invalid:9092,two.invalid:9092",
        "subscribe": "providerlog",
        "startingOffsets": "earliest",
        "minPartitions": "64",
        "maxRecordsPerPartition": "1000000",
        "maxOffsetsPerTrigger": f"{get_core_count(spark)}000000",
    }
    timestamp_options = open_topic(spark, "kafka://one.invalid:9092").source_options(
        since=at(0)
    )
    assert (timestamp_options["subscribe"], timestamp_options["startingTimestamp"]) == (
        "transactionlog",
        "1736121600000",
    )
    assert "startingOffsets" not in timestamp_options


def test_max_message_bytes_is_optional_and_configurable(spark):
    assert open_topic(spark, "kafka://one.invalid:9092").max_message_bytes is None
    topic = open_topic(spark, "kafka://one.invalid:9092", max_message_bytes=8_000_000)
    assert (
        int(topic.sink_options()["kafka.max.request.size"])
        > topic.max_message_bytes
        == 8_000_000
    )


def test_from_kafka_converts_records_to_message_schema(spark):
    kafka_schema = schema(
        key=BINARY,
        value=BINARY,
        topic=STRING,
        partition=INT,
        offset=LONG,
        timestamp=TIMESTAMP,
        timestampType=INT,
    )
    record = dict(
        zip(kafka_schema.names, [b"k", b"v", "t", 2, 7, at(0), 1], strict=True)
    )
    expected_message = message(
        7,
        "v",
        msg_key=b"k",
        topic="t",
        partition_id=2,
        msg_timestamp=at(0),
        msg_timestamp_type=1,
    )
    actual_df = from_kafka(make_df(spark, [record], kafka_schema))
    expected_df = make_df(spark, [expected_message], MESSAGES)
    assert actual_df.dtypes == expected_df.dtypes
    assert_same_rows(actual_df, expected_df)
