import random
from datetime import timedelta

import pytest
from pyspark.sql.functions import col

from tests.support.compare import assert_same_rows
from tests.support.rows import at, make_df
from tradeloom.operators import running
from tradeloom.schemas import LONG, STRING, TIMESTAMP, schema


@pytest.mark.parametrize("slice_seconds", [1, 60, 10**9])
@pytest.mark.parametrize("scan", [running.over_earlier_rows, running.over_later_rows])
def test_running_aggregates_are_independent_of_time_slice_size(
    spark, scan, slice_seconds
):
    rng = random.Random(3)
    rows, expected = [], []
    for key, length in {"long": 120, "short": 2, "": 0}.items():
        times = [
            None,
            *(at(seconds=tick / 2) for tick in sorted(rng.sample(range(2000), length))),
        ]
        values = [rng.choice([None, rng.randrange(-500, 500)]) for _ in times]
        for position, (time, value) in enumerate(zip(times, values, strict=True)):
            frame = (
                values[:position]
                if scan is running.over_earlier_rows
                else values[position + 1 :]
            )
            non_null = [x for x in frame if x is not None]
            rows.append({"key": key, "time": time, "value": value})
            expected.append(
                (
                    key,
                    time,
                    value,
                    max(non_null, default=None),
                    min(non_null, default=None),
                    len(frame),
                )
            )

    result = scan(
        make_df(
            spark,
            rng.sample(rows, len(rows)),
            schema(key=STRING, time=TIMESTAMP, value=LONG),
        ),
        ["key"],
        "time",
        timedelta(seconds=slice_seconds),
        most=running.running_max(col("value")),
        least=running.running_min(col("value")),
        rows_passed=running.running_count(),
    )
    assert_same_rows(result, expected)
