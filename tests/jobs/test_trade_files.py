"""The edge-case and malformed strings in these tests are synthetic."""

import gzip

import pytest

from tests.support.compare import assert_same_rows, collect_rows
from tests.support.rows import line
from tradeloom.jobs.deliveries import TopicPublisher, DeliveryResult
from tradeloom.jobs.trade_files import load_lines
from tradeloom.session import default_settings
from tradeloom.sources.topics import FolderTopic
from tradeloom.sources.trade_files import read_trade_files, stream_trade_files


@pytest.fixture
def files(tmp_path):
    input_dir = tmp_path / "files"
    input_dir.mkdir()
    return input_dir


def test_publishes_each_line_as_message_with_null_key(spark, files, output):
    (files / "a.csv").write_bytes('"é", b \r\n\r\n"x,y","say ""hi""",""\r\n'.encode())
    (files / "b.csv.gz").write_bytes(gzip.compress(b"same\nsame"))
    topic = FolderTopic(spark, output)
    result = TopicPublisher(spark, f"{output}-log").publish(
        read_trade_files(spark, str(files)), topic
    )
    assert (result.delivered, result.failed) == (5, 0)
    expected_values = ["é, b ", "", '"x,y","say ""hi""",', "same", "same"]
    assert_same_rows(
        topic.read().select("msg_key", "msg_value"),
        [(None, value.encode()) for value in expected_values],
    )


def test_records_failed_lines_and_resends_only_failures_once(spark, files, output):
    (files / "a.csv").write_text("fits\ntoo long\n")
    publisher = TopicPublisher(spark, f"{output}-log")
    topic = FolderTopic(spark, output)
    result = publisher.publish(
        read_trade_files(spark, str(files)),
        FolderTopic(spark, output, max_message_bytes=4),
    )
    assert result == DeliveryResult(delivered=1, failed=1)
    assert collect_rows(publisher.open_failures().drop("error")) == [
        ("a.csv", 2, 1, None, b"too long")
    ]

    assert [publisher.resend(topic), publisher.resend(topic)] == [
        DeliveryResult(1, 0),
        DeliveryResult(0, 0),
    ]
    assert_same_rows(topic.read().select("msg_value"), [(b"fits",), (b"too long",)])


def test_line_numbers_are_preserved_across_input_splits(spark, files):
    for name in ("a.csv", "b.csv"):
        (files / name).write_text("".join(f"{line_no}\n" for line_no in range(1, 2001)))
    with default_settings(spark, {"spark.sql.files.maxPartitionBytes": "1000"}):
        lines = read_trade_files(spark, str(files))
    assert_same_rows(
        lines,
        [
            (name, line_no, str(line_no))
            for name in ("a.csv", "b.csv")
            for line_no in range(1, 2001)
        ],
    )


def test_incremental_load_ingests_only_new_files(spark, files, output, runner):
    def load():
        df = load_lines(
            stream_trade_files(spark, str(files)), output, runner.checkpoint
        )
        return df.select("file_name", "malformed")

    (files / "first.csv").write_text(f"{line()}\n\n{line()}\n")
    assert_same_rows(load(), [("first.csv", False)] * 2)
    assert load().count() == 2
    (files / "50% + büro.csv").write_text("cut,short\n")
    assert_same_rows(load(), [("first.csv", False)] * 2 + [("50% + büro.csv", True)])
