"""Tests for the CSV landing folder. All edge-case and malformed strings are synthetic."""

import itertools

from tests.support.awkward_tables import CONTROL_CHAR_TEXTS, EDGE_CASE_TEXTS
from tests.support.compare import assert_same_rows
from tests.support.rows import make_df, day_at
from tradeloom.schemas import DATE, STRING, TRADE_COLUMNS, schema
from tradeloom.sources.files import Location
from tradeloom.sources.landing import LandingFolder

RAW_TRADE_SCHEMA = schema(**dict.fromkeys(TRADE_COLUMNS, STRING), trade_date=DATE)


def test_special_characters_round_trip_in_every_column_and_at_file_start(spark, output):
    special_texts = [
        "".join(chars)
        for length in (1, 2, 3)
        for chars in itertools.product('",\\\r\n #\0\ufeffa', repeat=length)
    ]
    single_row_file_cases = [
        (day, text)
        for day, text in enumerate(
            EDGE_CASE_TEXTS + CONTROL_CHAR_TEXTS + special_texts[:10], start=1
        )
    ]
    rows = [
        dict.fromkeys(TRADE_COLUMNS, text) | {"trade_date": day_at(day)}
        for day, text in [
            *single_row_file_cases,
            *((0, text) for text in [*special_texts, None]),
        ]
    ]
    trades = make_df(spark, rows, RAW_TRADE_SCHEMA)
    folder = LandingFolder(spark, output)
    folder.append(trades)
    assert_same_rows(folder.read(), trades)


def test_plain_csv_reader_recovers_regions_that_are_valid_partition_values(
    spark, output
):
    regions = [" padded ", "a/b:c=d", "50% *", "..", "_other", "x" * 245, "/" * 81]
    regions += ["Île-Dorane"] if Location(spark, output).allows_unicode() else []
    rows = [
        {"transaction_id": "t", "region_id": region, "trade_date": day_at(0)}
        for region in [*regions, "x" * 246]
    ]
    LandingFolder(spark, output).append(make_df(spark, rows, RAW_TRADE_SCHEMA))
    assert_same_rows(
        spark.read.csv(output).select("region_id"),
        [(region,) for region in [*regions, "_other"]],
    )
