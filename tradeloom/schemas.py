"""Explicit schemas for the input and warehouse tables. Schemas are never inferred from data."""

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

AMOUNT = DecimalType(20, 5)
TOTAL = DecimalType(30, 5)
BINARY = BinaryType()
DATE = DateType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()
INT = IntegerType()
LONG = LongType()
STRING = StringType()
TIMESTAMP = TimestampType()


def schema(*fields: StructField, **columns: DataType) -> StructType:
    """Build a schema from existing fields followed by new nullable columns."""
    return StructType(
        [
            *fields,
            *(StructField(name, data_type) for name, data_type in columns.items()),
        ]
    )


VALID_PERIOD = {"valid_from": TIMESTAMP, "valid_to": TIMESTAMP}
SYSTEM_PERIOD = {"transaction_from": TIMESTAMP, "transaction_to": TIMESTAMP}

# The business columns of a trade version, excluding the system-time period.
TRADE_FACTS = schema(
    transaction_id=STRING,
    transaction_date=TIMESTAMP,
    security_id=STRING,
    region_id=STRING,
    trade_volume=AMOUNT,
    trade_value=AMOUNT,
    security_type=STRING,
    trade_type=STRING,
    price_per_unit=AMOUNT,
    **VALID_PERIOD,
)
TRADES = schema(*TRADE_FACTS, **SYSTEM_PERIOD)
TRADE_COLUMNS = tuple(TRADES.names)
TRADE_CHANGES = schema(
    *schema(change_id=LONG, change_type=STRING, recorded_at=TIMESTAMP), *TRADE_FACTS
)
TRADE_FILE_LINES = schema(file_name=STRING, line_no=LONG, line_text=STRING)

MESSAGES = schema(
    topic=STRING,
    partition_id=LONG,
    msg_offset=LONG,
    msg_timestamp=TIMESTAMP,
    msg_timestamp_type=INT,
    msg_key=BINARY,
    msg_value=BINARY,
)
SPLIT_MESSAGES = schema(
    partition_id=LONG, msg_offset=LONG, **dict.fromkeys(TRADE_COLUMNS, STRING)
)
REJECTED_MESSAGES = schema(
    partition_id=LONG, msg_offset=LONG, reasons=STRING, raw_value=STRING
)

SECURITY_ATTRIBUTES = schema(security_name=STRING, security_type=STRING, sector=STRING)
SECURITIES = schema(*schema(security_id=STRING), *SECURITY_ATTRIBUTES)
REGION_ATTRIBUTES = schema(region_name=STRING, country=STRING)
REGIONS = schema(*schema(region_id=STRING), *REGION_ATTRIBUTES)

TRANSACTION_SUMMARY = schema(
    transaction_date=DATE,
    security_type=STRING,
    region_name=STRING,
    total_trade_volume=AMOUNT,
    total_trade_value=AMOUNT,
)
HISTORICAL_PRICES = schema(
    security_id=STRING,
    date=DATE,
    closing_price=AMOUNT,
    open_price=AMOUNT,
    high_price=AMOUNT,
    low_price=AMOUNT,
)
PERFORMANCE_METRICS = schema(
    performance_id=STRING,
    security_id=STRING,
    start_date=DATE,
    end_date=DATE,
    roi=AMOUNT,
    volatility=AMOUNT,
    sharpe_ratio=AMOUNT,
    **VALID_PERIOD,
    **SYSTEM_PERIOD,
)
ROLLING_PERFORMANCE = schema(
    security_id=STRING,
    start_date=DATE,
    end_date=DATE,
    roi=AMOUNT,
    volatility=AMOUNT,
    **VALID_PERIOD,
    **SYSTEM_PERIOD,
    closes_digest=STRING,
)
TRANSACTION_METRICS = schema(
    security_id=STRING,
    region_id=STRING,
    date=DATE,
    average_trade_volume=AMOUNT,
    max_trade_volume=AMOUNT,
    trade_volume_std_dev=AMOUNT,
)
UNROUNDED_METRICS = schema(
    security_id=STRING,
    region_id=STRING,
    date=DATE,
    average_trade_volume=DOUBLE,
    max_trade_volume=AMOUNT,
    trade_volume_std_dev=DOUBLE,
)
ANOMALIES = schema(
    anomaly_id=STRING,
    security_id=STRING,
    region_id=STRING,
    date=DATE,
    anomaly_type=STRING,
    anomaly_score=AMOUNT,
    description=STRING,
    **VALID_PERIOD,
    **SYSTEM_PERIOD,
)

BROKER_OFFSETS = schema(
    topic=STRING, partition_id=LONG, sample_ts=TIMESTAMP, end_offset=LONG
)
CONSUMER_OFFSETS = schema(
    consumer_group=STRING,
    topic=STRING,
    partition_id=LONG,
    sample_ts=TIMESTAMP,
    committed_offset=LONG,
)
JOB_ATTEMPTS = schema(
    run_id=LONG,
    job_name=STRING,
    attempt_no=INT,
    scheduled_at=TIMESTAMP,
    started_at=TIMESTAMP,
    ended_at=TIMESTAMP,
    attempt_status=STRING,
    error_text=STRING,
)
