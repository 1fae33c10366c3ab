"""Stream-static joins between trades and stored tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tradeloom.operators.detectors import detect_outlier_trades
from tradeloom.operators.dimensions import route_by_foreign_keys
from tradeloom.operators.parsing import split_messages, cast_trade_columns
from tradeloom.schemas import AMOUNT, DOUBLE, LONG, STRING, TRADES, schema
from tradeloom.sources.topics import Topic
from tradeloom.streaming.outputs import BatchLog
from tradeloom.streaming.runner import Runner

VOLUME_ALERTS = schema(
    partition_id=LONG,
    msg_offset=LONG,
    transaction_id=STRING,
    security_id=STRING,
    trade_volume=AMOUNT,
    score=DOUBLE,
)
ENRICHED_TRADES = schema(
    *TRADES,
    security_name=STRING,
    listed_security_type=STRING,
    sector=STRING,
    region_name=STRING,
    country=STRING,
    destination=STRING,
)


class Enrichment:
    """Enriches trades with security and region attributes.

    Writes two tables under ``output``: ``destination=enriched``, and ``destination=orphans`` for trades
    with a foreign key that is missing from its dimension table. ``trades`` reads both.
    """

    def __init__(self, spark: SparkSession, output: str) -> None:
        self.trades = BatchLog(spark, output, ENRICHED_TRADES, ["destination"])

    def start(
        self,
        trades: DataFrame,
        securities: DataFrame,
        regions: DataFrame,
        runner: Runner,
    ) -> StreamingQuery:
        """Start the streaming query."""

        def enrich_batch(batch_df: DataFrame, batch_id: int) -> None:
            self.trades.write(
                route_by_foreign_keys(batch_df, securities, regions), batch_id
            )

        return runner.for_each_batch(
            "enrichment", trades, enrich_batch, [self.trades.path]
        )


def start_volume_alerts(
    topic: Topic, baselines: DataFrame, output: str, runner: Runner
) -> StreamingQuery:
    """Append an alert for each message whose volume is an outlier for its security (see ``compute_volume_baselines``).

    ``baselines`` is re-read in every micro-batch, so it should be a stored table rather than a query over the history.
    """
    alerts = detect_outlier_trades(
        cast_trade_columns(split_messages(topic.subscribe())), baselines
    )
    return runner.append("volume_alerts", alerts.select(*VOLUME_ALERTS.names), output)
