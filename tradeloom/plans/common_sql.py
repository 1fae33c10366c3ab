"""DuckDB SQL fragments shared by the ``*_sql`` modules.

The statements say what a plan returns as directly as SQL allows, with no regard for speed or skew, and on
purpose in another way than the plan computes it.
"""

from tradeloom.schemas import AMOUNT, TIMESTAMP, TRADE_COLUMNS, TRADES

TRADE_FIELDS = ", ".join(TRADE_COLUMNS)
UUID_PATTERN = "[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}"


def day(instant: str) -> str:
    """The UTC day of an instant."""
    return f"({instant} AT TIME ZONE 'UTC')::DATE"


def start_of_day(date: str) -> str:
    """The instant at which a UTC day starts."""
    return f"(({date})::TIMESTAMP AT TIME ZONE 'UTC')"


def known_at(instant: str) -> str:
    """Whether the system held a row at an instant."""
    return f"(transaction_from <= {instant} AND (transaction_to IS NULL OR transaction_to > {instant}))"


def change(value: str, base: str) -> str:
    """The relative change from ``base`` to ``value``."""
    return f"(({value} - {base})::DOUBLE / nullif({base}, 0)::DOUBLE)"


def cast_to_stored_precision(number: str) -> str:
    """A figure as it comes back from a table."""
    return f"try_cast({number}::VARCHAR AS DECIMAL(20,5))::DOUBLE"


def substitute_trades(rows: str, query: str) -> str:
    """A query with other rows in place of the trades."""
    return f"(WITH other_trades AS ({rows}) FROM (WITH trades AS (FROM other_trades) FROM ({query})))"


def as_time(text: str) -> str:
    """A strictly spelled UTC time, or null."""
    pattern = "[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]([.][0-9]{1,6})?"
    return f"""CASE WHEN regexp_full_match({text}, '{pattern}') AND {text} >= '0001'
        THEN try_cast({text} || '+00' AS TIMESTAMPTZ) END"""


def as_amount(text: str) -> str:
    """A strictly spelled amount, or null. Only the sixth decimal place decides how it is rounded."""
    return f"""CASE WHEN regexp_full_match({text}, '-?[0-9]+([.][0-9]+)?') THEN try_cast(round(try_cast(
        regexp_extract({text}, '-?[0-9]+([.][0-9]{{1,6}})?') AS DECIMAL(38,6)), 5) AS DECIMAL(20,5)) END"""


_PARSERS = {TIMESTAMP: as_time, AMOUNT: as_amount}

NAMED_FIELDS = ", ".join(
    f"nullif(fields[{n}], '') AS {name}" for n, name in enumerate(TRADE_COLUMNS, 1)
)
TYPED_FIELDS = ", ".join(
    f"{_PARSERS.get(c.dataType, str)(c.name)} AS {c.name}" for c in TRADES
)

# Common table expressions, each to be placed after WITH and after those it reads.

MESSAGES_CTES = f"""
messages AS (
    SELECT partition_id, msg_offset, msg_timestamp, decode(msg_key) AS msg_key, decode(msg_value) AS msg_value
    FROM topic_messages WHERE topic = 'transactionlog'),
split_messages AS (
    SELECT * EXCLUDE (fields), {NAMED_FIELDS}
    FROM (SELECT *, string_split(msg_value, ',') AS fields FROM messages)),
typed_messages AS (SELECT partition_id, msg_offset, {TYPED_FIELDS} FROM split_messages)
"""

FILE_LINES_CTES = f"""
line_fields AS (
    SELECT *, list_transform(
        regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^,]*),', 1),
        lambda field: CASE WHEN regexp_full_match(field, '"([^"]|"")*"')
            THEN replace(field[2:-2], '""', '"') ELSE field END) AS fields
    FROM trade_file_lines),
split_lines AS (
    SELECT file_name, line_no, len(fields) AS field_count, {NAMED_FIELDS}
    FROM line_fields WHERE trim(line_text, ' ') <> ''),
typed_lines AS (SELECT file_name, line_no, {TYPED_FIELDS} FROM split_lines)
"""

LINE_MESSAGES_CTES = f"""{FILE_LINES_CTES},
line_messages AS (
    SELECT file_name, line_no, array_to_string(list_transform(fields, lambda field:
        if(regexp_matches(field, '[,"]'), '"' || replace(field, '"', '""') || '"', field)), ',') AS msg_value
    FROM line_fields)
"""

CURRENT_TRADES_CTE = f"""
current_trades AS (
    SELECT trades.*, {day("transaction_date")} AS date, region_name
    FROM trades LEFT JOIN regions USING (region_id) WHERE transaction_to IS NULL)
"""


def build_closes_query(trades: str, *by: str) -> str:
    """A query for the daily closes of trades that have a ``date``."""
    key = ", ".join(["security_id", "date", *by])
    return f"""
    SELECT {key}, price_per_unit AS closing_price FROM {trades}
    WHERE security_id IS NOT NULL AND date IS NOT NULL AND price_per_unit IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY {key}
        ORDER BY transaction_date DESC, transaction_id DESC NULLS LAST, price_per_unit DESC) = 1"""


def build_volumes_query(trades: str, *by: str) -> str:
    """A query for the daily volume statistics of trades that have a ``date``."""
    key = ", ".join(["security_id", "region_id", "date", *by])
    return f"""
    SELECT {key}, sum(trade_volume)::DOUBLE / count(*) AS observed, max(trade_volume) AS max_trade_volume,
           stddev_samp(trade_volume::DOUBLE) AS trade_volume_std_dev
    FROM {trades}
    WHERE security_id IS NOT NULL AND region_id IS NOT NULL AND date IS NOT NULL AND trade_volume IS NOT NULL
    GROUP BY ALL"""


def build_zscores_query(rows: str, value: str, series: str) -> str:
    """A query for the z-score of each row against the up to 14 before it."""
    return f"""
    SELECT *, ({value} - baseline_mean) / baseline_std AS score
    FROM (
        SELECT *, avg({value}) OVER w AS baseline_mean, list_stddev_samp(list({value}) OVER w) AS baseline_std,
               count(*) OVER w AS seen
        FROM {rows} WINDOW w AS (PARTITION BY {series} ORDER BY date ROWS BETWEEN 14 PRECEDING AND 1 PRECEDING))
    WHERE seen >= 5 AND baseline_std >= 1e-9"""


CLOSES_CTES = f"""{CURRENT_TRADES_CTE},
closes AS ({build_closes_query("current_trades")}),
returns AS (
    SELECT *, lag(date) OVER w AS previous_date,
           {change("closing_price", "lag(closing_price) OVER w")} AS daily_return
    FROM closes WINDOW w AS (PARTITION BY security_id ORDER BY date))
"""
