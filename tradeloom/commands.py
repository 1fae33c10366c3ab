"""Entry points that take string paths or URIs and run a job to completion. ``cli`` exposes each as a subcommand."""

from collections.abc import Sequence
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tradeloom import schemas
from tradeloom.jobs import (
    compaction,
    derived_tables,
    dimensions,
    model_findings,
    trade_files,
    warehouse_cycle,
)
from tradeloom.jobs.deliveries import TopicPublisher
from tradeloom.jobs.scheduled_ingest import ScheduledIngest
from tradeloom.jobs.trade_history import TradeHistory
from tradeloom.models.features import build_volume_features
from tradeloom.models.saved import Detector
from tradeloom.operators.parsing import split_messages
from tradeloom.operators.quality import run_suite
from tradeloom.plans.catalog import discover_plans
from tradeloom.sources.data_folder import DataFolder
from tradeloom.sources.files import write_files
from tradeloom.sources.landing import LandingFolder
from tradeloom.sources.tables import ConnectorTable
from tradeloom.sources.topics import open_topic
from tradeloom.sources.trade_files import read_trade_files, stream_trade_files
from tradeloom.sources.warehouse import (
    TRANSACTION_METRICS,
    TRANSACTIONS,
    ExternalWarehouse,
    Warehouse,
)
from tradeloom.streaming.followers import STREAMING_JOBS
from tradeloom.streaming.landing import (
    LANDING_INTERVAL,
    FanOut,
    start_csv_landing,
    start_raw_archive,
    start_tail,
)
from tradeloom.streaming.runner import Runner, await_all
from tradeloom.streaming.validation import StreamValidation, ValidatedLanding
from tradeloom.streaming.warehouse_load import LOAD_INTERVAL, start_warehouse_load

ZERO_INTERVAL = timedelta(0)


def bootstrap(
    spark: SparkSession, warehouse: str, database: str, securities: str, regions: str
) -> None:
    """Create the database and its eight tables, truncating any that exist, and load both dimensions."""
    dimensions.bootstrap(
        Warehouse(spark, warehouse, database),
        spark.read.schema(schemas.SECURITY_ATTRIBUTES).parquet(securities),
        spark.read.schema(schemas.REGION_ATTRIBUTES).parquet(regions),
    )


def load_securities(
    spark: SparkSession,
    warehouse: str,
    securities: str,
    upsert: bool = False,
    database: str | None = None,
) -> None:
    """Overwrite the securities dimension with a full extract, or upsert the extract into it."""
    load = dimensions.upsert_securities if upsert else dimensions.load_securities
    load(
        _open_warehouse(spark, warehouse, database),
        spark.read.schema(schemas.SECURITY_ATTRIBUTES).parquet(securities),
    )


def load_regions(
    spark: SparkSession, warehouse: str, regions: str, database: str | None = None
) -> None:
    """Overwrite the regions dimension with a full extract."""
    regions_df = spark.read.schema(schemas.REGION_ATTRIBUTES).parquet(regions)
    dimensions.load_regions(_open_warehouse(spark, warehouse, database), regions_df)


def load_external_dimensions(
    spark: SparkSession,
    securities: str,
    regions: str,
    connector: str,
    options: Sequence[tuple[str, str]],
) -> None:
    """Overwrite both dimensions in an external system. In the options, {table} expands to each table's name."""
    dimensions.load_dimensions(
        ExternalWarehouse(spark, connector, dict(options)),
        spark.read.schema(schemas.SECURITY_ATTRIBUTES).parquet(securities),
        spark.read.schema(schemas.REGION_ATTRIBUTES).parquet(regions),
    )


def validate_files(spark: SparkSession, files: str, output: str) -> int:
    """Validate trade files without publishing, and write failures and per-file results. Exit with 1 on any failure."""
    lines_df = read_trade_files(spark, files)
    write_files(trade_files.validate_lines(lines_df), f"{output}/failures")
    failures_df = spark.read.parquet(f"{output}/failures")
    write_files(
        trade_files.summarize_file_validation(lines_df, failures_df),
        f"{output}/verdicts",
    )
    failures_df.orderBy("file_name", "line_no", "check_name").show(truncate=False)
    return 0 if failures_df.isEmpty() else 1


def publish(
    spark: SparkSession,
    files: str,
    topic: str,
    deliveries: str,
    max_message_bytes: int | None = None,
) -> int:
    """Publish each trade file line as a message. If any are rejected, save them for resending and exit with 1."""
    target = open_topic(spark, topic, max_message_bytes)
    return (
        1
        if TopicPublisher(spark, deliveries)
        .publish(read_trade_files(spark, files), target)
        .failed
        else 0
    )


def resend(
    spark: SparkSession,
    topic: str,
    deliveries: str,
    max_message_bytes: int | None = None,
) -> int:
    """Retry publishing previously rejected lines. Exit with 1 if any are rejected again."""
    return (
        1
        if TopicPublisher(spark, deliveries)
        .resend(open_topic(spark, topic, max_message_bytes))
        .failed
        else 0
    )


def load_files(spark: SparkSession, files: str, output: str, checkpoint: str) -> None:
    """Incrementally load new trade files into a typed table."""
    trade_files.load_lines(stream_trade_files(spark, files), output, checkpoint)


def land(
    spark: SparkSession,
    topic: str,
    output: str,
    checkpoint: str,
    interval: timedelta = LANDING_INTERVAL,
    drain: bool = False,
    quiet: bool = False,
) -> None:
    """Land all trade messages as CSV, partitioned by day and region."""
    runner = Runner(spark, checkpoint, None if drain else interval)
    await_all(
        start_csv_landing(open_topic(spark, topic), output, runner, console=not quiet)
    )


def land_validated(
    spark: SparkSession,
    topic: str,
    output: str,
    checkpoint: str,
    interval: timedelta = LANDING_INTERVAL,
    drain: bool = False,
) -> None:
    """Land the first valid message per trade ID as CSV, and quarantine invalid messages."""
    runner = Runner(spark, checkpoint, None if drain else interval)
    await_all([ValidatedLanding(spark, output).start(open_topic(spark, topic), runner)])


def fan_out(
    spark: SparkSession,
    topic: str,
    output: str,
    checkpoint: str,
    interval: timedelta = LANDING_INTERVAL,
    drain: bool = False,
) -> None:
    """Stream parsed trade messages to independent CSV and table sinks."""
    runner = Runner(spark, checkpoint, None if drain else interval)
    await_all(
        FanOut(spark, output).start(open_topic(spark, topic), runner), independent=True
    )


def archive(
    spark: SparkSession,
    topic: str,
    output: str,
    checkpoint: str,
    table_format: str = "parquet",
    interval: timedelta = ZERO_INTERVAL,
    drain: bool = False,
) -> None:
    """Append raw trade messages to a table."""
    runner = Runner(spark, checkpoint, None if drain else interval)
    await_all(
        [start_raw_archive(open_topic(spark, topic), output, runner, table_format)]
    )


def load_warehouse(
    spark: SparkSession,
    topic: str,
    warehouse: str,
    checkpoint: str,
    database: str | None = None,
    interval: timedelta = LOAD_INTERVAL,
    drain: bool = False,
) -> None:
    """Parse and deduplicate trade messages, and append them to the transactions table."""
    runner = Runner(spark, checkpoint, None if drain else interval)
    await_all(
        [
            start_warehouse_load(
                open_topic(spark, topic),
                _open_warehouse(spark, warehouse, database),
                runner,
            )
        ]
    )


def load_external(
    spark: SparkSession,
    topic: str,
    connector: str,
    options: Sequence[tuple[str, str]],
    checkpoint: str,
    interval: timedelta = LOAD_INTERVAL,
    drain: bool = False,
) -> None:
    """Like load-warehouse, for a transactions table in another system."""
    runner = Runner(spark, checkpoint, None if drain else interval)
    target = ConnectorTable(spark, connector, dict(options))
    await_all([start_warehouse_load(open_topic(spark, topic), target, runner)])


def tail(spark: SparkSession, topic: str, since: datetime, drain: bool = False) -> None:
    """Print raw trade messages starting from a timestamp."""
    runner = Runner.in_scratch(spark, None if drain else ZERO_INTERVAL)
    await_all(start_tail(open_topic(spark, topic), since, runner))


def ingest_run(
    spark: SparkSession, topic: str, output: str, checkpoint: str, run_no: int
) -> None:
    """Run one scheduled ingestion: land new messages, retry once on failure, and log each attempt."""
    ScheduledIngest(spark, output, checkpoint).run(open_topic(spark, topic), run_no)


def validate(spark: SparkSession, topic: str) -> int:
    """Run the data quality suite on the topic's messages. Exit with 1 if any check fails."""
    report = run_suite(split_messages(open_topic(spark, topic).read())).collect()
    for check in sorted(report):
        status = "passed" if check.success else "FAILED"
        print(
            f"{status} {check.check_name}({check.column_name}): {check.failed} of {check.checked} failed"
        )
    return 0 if report[0].suite_success else 1


def validate_stream(
    spark: SparkSession,
    topic: str,
    output: str,
    checkpoint: str,
    interval: timedelta = LANDING_INTERVAL,
    drain: bool = False,
) -> None:
    """Run the data quality suite on each micro-batch, and write the reports, rejected messages and valid messages."""
    runner = Runner(spark, checkpoint, None if drain else interval)
    await_all([StreamValidation(spark, output).start(open_topic(spark, topic), runner)])


def follow(
    spark: SparkSession,
    job: str,
    data: str,
    output: str,
    checkpoint: str,
    interval: timedelta = LANDING_INTERVAL,
    drain: bool = False,
) -> None:
    """Run a streaming analytics job on the tables in a data directory as new rows arrive."""
    runner = Runner(spark, checkpoint, None if drain else interval)
    await_all([STREAMING_JOBS[job](DataFolder(spark, data), output, runner)])


def compact(
    spark: SparkSession,
    landing: str,
    warehouse: str,
    first_day: date | None = None,
    database: str | None = None,
) -> None:
    """Compact a landing directory into a typed table, and add its new trades to the transactions table."""
    compaction.load_landed(
        LandingFolder(spark, landing),
        _open_warehouse(spark, warehouse, database),
        first_day,
    )


def apply_changes(
    spark: SparkSession,
    warehouse: str,
    changes: str,
    fold: bool = False,
    database: str | None = None,
) -> None:
    """Ingest a change log of inserts, corrections and deletes. The next refresh merges them into transactions."""
    history = TradeHistory(_open_warehouse(spark, warehouse, database))
    history.amend(spark.read.schema(schemas.TRADE_CHANGES).parquet(changes))
    if fold:
        history.fold()


def rebuild(
    spark: SparkSession, warehouse: str, as_of: datetime, database: str | None = None
) -> None:
    """Rebuild the derived tables from the transactions known as of a timestamp."""
    warehouse_cycle.rebuild(_open_warehouse(spark, warehouse, database), as_of)


def end_of_day(
    spark: SparkSession, warehouse: str, day: date, database: str | None = None
) -> None:
    """Refresh the derived tables through the end of a business day."""
    warehouse_cycle.close_business_day(_open_warehouse(spark, warehouse, database), day)


def cycle(
    spark: SparkSession,
    topic: str,
    warehouse: str,
    checkpoint: str,
    as_of: datetime,
    database: str | None = None,
) -> None:
    """Ingest new trade messages, then refresh the derived tables from the current trades."""
    warehouse_cycle.ingest_and_refresh(
        _open_warehouse(spark, warehouse, database),
        open_topic(spark, topic),
        checkpoint,
        as_of,
    )


def reported(
    spark: SparkSession,
    warehouse: str,
    known_at: datetime,
    valid_at: datetime,
    output: str | None = None,
) -> None:
    """Show or write the performance metrics and anomalies as reported at a point in time."""
    _write_or_show(
        derived_tables.read_reports_as_of(
            _open_warehouse(spark, warehouse), known_at, valid_at
        ),
        output,
    )


def train(
    spark: SparkSession, warehouse: str, model: str, before: date, kind: str = "plane"
) -> None:
    """Train and save an anomaly model on the stored volume metrics before a cutoff date."""
    features_df = _load_features(_open_warehouse(spark, warehouse)).filter(
        col("date") < before
    )
    Detector.train(features_df, kind).save(spark, model)


def score(
    spark: SparkSession,
    warehouse: str,
    model: str,
    first_day: date,
    as_of: datetime,
    database: str | None = None,
) -> None:
    """Score the stored volume metrics from a start date onward with a saved model, and record the anomalies."""
    target_warehouse = _open_warehouse(spark, warehouse, database)
    model_findings.record_model_findings(
        target_warehouse,
        Detector.load(spark, model),
        _load_features(target_warehouse),
        first_day,
        as_of,
    )


def retrain(
    spark: SparkSession,
    warehouse: str,
    first_day: date,
    as_of: datetime,
    kind: str = "plane",
    database: str | None = None,
) -> None:
    """Train and save a model on data before a start date, and replace its findings from that date onward."""
    target_warehouse = _open_warehouse(spark, warehouse, database)
    model_findings.retrain(
        target_warehouse, _load_features(target_warehouse), first_day, as_of, kind
    )


def query(spark: SparkSession, plan: str, data: str, output: str | None = None) -> None:
    """Run a predefined query on a data directory, and show the result or write it to a new directory."""
    _write_or_show(discover_plans()[plan](spark, data), output)


def _write_or_show(df: DataFrame, output: str | None) -> None:
    if output:
        write_files(df, output)
    else:
        df.show(truncate=False)


def _open_warehouse(
    spark: SparkSession, root: str, database: str | None = None
) -> Warehouse:
    warehouse = Warehouse(spark, root, database)
    if not warehouse.table(TRANSACTIONS).exists():
        raise FileNotFoundError(
            f"There is no warehouse at {root}; run bootstrap first."
        )
    if database:
        dimensions.create_database(warehouse)
    return warehouse


def _load_features(warehouse: Warehouse) -> DataFrame:
    return build_volume_features(warehouse.table(TRANSACTION_METRICS).read())


COMMANDS = (
    bootstrap,
    load_securities,
    load_regions,
    load_external_dimensions,
    validate_files,
    publish,
    resend,
    load_files,
    land,
    land_validated,
    fan_out,
    archive,
    load_warehouse,
    load_external,
    tail,
    ingest_run,
    validate,
    validate_stream,
    follow,
    compact,
    apply_changes,
    rebuild,
    end_of_day,
    cycle,
    reported,
    train,
    score,
    retrain,
    query,
)
