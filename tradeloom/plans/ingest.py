"""Plans that ingest trades from the topic into file, table and console sinks, and merge trade feeds."""

from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tradeloom.functions.text import parse_time
from tradeloom.jobs.deliveries import TopicPublisher
from tradeloom.jobs.messages import merge_trade_feeds, summarize_topic
from tradeloom.operators.deduplication import MESSAGE_POSITION
from tradeloom.operators.parsing import parse_trade_messages, parse_json_messages
from tradeloom.schemas import TRADE_COLUMNS
from tradeloom.scratch import new_scratch_path
from tradeloom.sources.data_folder import DataFolder
from tradeloom.sources.files import read_output
from tradeloom.sources.landing import LandingFolder
from tradeloom.sources.topics import PROVIDER_TOPIC, FolderTopic
from tradeloom.sources.warehouse import TRANSACTIONS, Warehouse
from tradeloom.streaming import landing
from tradeloom.streaming.runner import Runner, await_all
from tradeloom.streaming.validation import ValidatedLanding
from tradeloom.streaming.warehouse_load import start_warehouse_load

SUBSCRIBED_AT = datetime(2025, 3, 20, tzinfo=UTC)
RISING_LIMITS = (256, 1024, None)


def topic_to_partitioned_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every trade message to CSV partitioned by day and region, and return the written rows."""
    topic = DataFolder(spark, data_dir).topic()
    output_path = new_scratch_path(spark, "landing")
    await_all(landing.start_csv_landing(topic, output_path, Runner.in_scratch(spark)))
    landed_trades = LandingFolder(spark, output_path).read()
    return landed_trades.withColumn(
        "transaction_date", parse_time(col("transaction_date"))
    )


def topic_to_validated_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay messages in timestamp order, write the first valid one per trade ID and return the written rows."""
    job = ValidatedLanding(spark, new_scratch_path(spark, "validated"))
    runner = Runner.in_scratch(spark)
    for replayed_data in DataFolder(spark, data_dir).replay(
        ["topic_messages"], "msg_timestamp"
    ):
        job.start(replayed_data.topic(), runner).awaitTermination()
    return job.landed.read()


def topic_to_raw_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive raw messages from the trade topic and return the archived rows."""
    topic = DataFolder(spark, data_dir).topic()
    archive_path = new_scratch_path(spark, "archive")
    landing.start_raw_archive(
        topic, archive_path, Runner.in_scratch(spark)
    ).awaitTermination()
    return read_output(spark, archive_path, landing.RAW_MESSAGES)


def topic_to_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse and deduplicate trade messages, load them into an empty transactions table and return the table."""
    topic = DataFolder(spark, data_dir).topic()
    warehouse = Warehouse.in_scratch(spark)
    start_warehouse_load(topic, warehouse, Runner.in_scratch(spark)).awaitTermination()
    return warehouse.table(TRANSACTIONS).read()


def topic_to_console(
    spark: SparkSession, data_dir: str, since: datetime = SUBSCRIBED_AT
) -> DataFrame:
    """Tail raw trade messages to the console from the offsets at ``since`` and return all consumed messages."""
    topic = DataFolder(spark, data_dir).topic()
    transcript_path = new_scratch_path(spark, "transcript")
    await_all(
        landing.start_tail(topic, since, Runner.in_scratch(spark), transcript_path)
    )
    return read_output(spark, transcript_path, landing.TAILED_MESSAGES)


def topic_to_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate raw messages into daily trade volume and value by security type and region name."""
    data = DataFolder(spark, data_dir)
    return summarize_topic(
        Warehouse.in_scratch(spark), data.topic(), data.table("regions")
    )


def parse_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse messages that have a trade ID into typed trades, keeping the partition and offset for lineage."""
    return parse_trade_messages(DataFolder(spark, data_dir).topic().read()).select(
        *MESSAGE_POSITION, *TRADE_COLUMNS
    )


def parse_json_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the data provider's JSON messages into typed trades, flagging malformed messages as corrupt."""
    messages = DataFolder(spark, data_dir).topic(PROVIDER_TOPIC).read()
    return parse_json_messages(messages).select(
        *MESSAGE_POSITION, "corrupt", *TRADE_COLUMNS
    )


def merge_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the topic, file and data provider feeds into one trade table, in that order of precedence."""
    data = DataFolder(spark, data_dir)
    return merge_trade_feeds(
        Warehouse.in_scratch(spark),
        data.topic(),
        data.table("trade_file_lines"),
        data.topic(PROVIDER_TOPIC),
    )


def resend_failed_deliveries(
    spark: SparkSession, data_dir: str, limits: Sequence[int | None] = RISING_LIMITS
) -> DataFrame:
    """Publish file lines, retry rejected ones at increasing message size limits and return per-line delivery status."""
    lines = DataFolder(spark, data_dir).table("trade_file_lines")
    topic_path = new_scratch_path(spark, "topic")
    initial_topic, *retry_topics = (
        FolderTopic(spark, topic_path, max_message_bytes=limit) for limit in limits
    )
    publisher = TopicPublisher(spark, new_scratch_path(spark, "deliveries"))
    publisher.publish(lines, initial_topic)
    for topic in retry_topics:
        publisher.resend(topic)
    return publisher.trace(lines, initial_topic)
