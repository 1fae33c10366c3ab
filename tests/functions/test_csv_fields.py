"""The edge-case and malformed strings in these tests are synthetic."""

import csv
import io
import itertools

from tests.support.rows import evaluate
from tradeloom.functions.csv_fields import minimal_quoting, split_csv

FIELDS = ["", " ", "a", ",", '"', '""', 'a,"b"', "\\", "é\U0001f600"]
RECORDS = [
    list(fields) for size in (2, 3) for fields in itertools.product(FIELDS, repeat=size)
]


def write_csv_record(fields, quoting):
    buffer = io.StringIO()
    csv.writer(buffer, quoting=quoting, lineterminator="").writerow(fields)
    return buffer.getvalue()


def test_split_csv_round_trips_fields(spark):
    for quoting in (csv.QUOTE_ALL, csv.QUOTE_MINIMAL):
        assert (
            evaluate(
                spark,
                split_csv,
                [write_csv_record(fields, quoting) for fields in RECORDS],
            )
            == RECORDS
        )


def test_minimal_quoting_removes_unnecessary_quotes(spark):
    requoted = evaluate(
        spark,
        minimal_quoting,
        [write_csv_record(fields, csv.QUOTE_ALL) for fields in RECORDS],
    )
    assert requoted == [
        write_csv_record(fields, csv.QUOTE_MINIMAL) for fields in RECORDS
    ]


def test_split_csv_treats_malformed_quotes_as_literals(spark):
    assert evaluate(spark, split_csv, ['"open,b', 'a"b,c', ""]) == [
        ['"open', "b"],
        ['a"b', "c"],
        [""],
    ]


def test_split_csv_preserves_very_long_quoted_field(spark):
    fields = ['x",' * 200_000, "end"]
    assert evaluate(spark, split_csv, [write_csv_record(fields, csv.QUOTE_ALL)]) == [
        fields
    ]
