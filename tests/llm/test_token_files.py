import random
from collections import Counter
from itertools import accumulate
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from pyspark.sql.functions import lit

from tradeloom.llm import varint
from tradeloom.llm.token_files import read_token_files, write_token_files
from tradeloom.llm.token_shards import MAGIC, read_shard
from tradeloom.session import default_settings


@pytest.fixture
def encoded(spark):
    return lambda rows: spark.createDataFrame(rows, "doc_id long, ids array<int>")


@given(st.lists(st.tuples(*[st.integers(0, 2**32 - 1)] * varint.GROUP)))
@settings(deadline=None, database=None)
def test_varint_round_trip(groups):
    values = np.array(groups, np.uint32).ravel()
    assert varint.decode(*varint.encode(values)).tolist() == values.tolist()


def test_varint_uses_minimum_bytes_per_value():
    control, data = varint.encode(np.array([255, 256, 2**16, 2**24]))
    assert (control.tolist(), data.tolist()) == (
        [0b11_10_01_00],
        [255, 0, 1, 0, 0, 1, 0, 0, 0, 1],
    )


def test_edge_case_rows_round_trip_in_order_across_shards(spark, encoded, output):
    rng = random.Random(4)
    rows = [
        (rng.randrange(-20, 20), rng.choices(range(100_000), k=rng.randrange(12)))
        for _ in range(150)
    ]
    rows += [
        (None, [5]),
        (3, None),
        (4, [7, None, 8]),
        (2**62, list(range(99_999))),
        *[(9, [1, 2])] * 60,
    ]
    rng.shuffle(rows)
    small_task_conf = {
        "spark.sql.execution.arrow.maxRecordsPerBatch": "9",
        "spark.sql.adaptive.enabled": "false",
    }
    with default_settings(spark, small_task_conf):
        write_token_files(
            encoded(rows).withColumns({"row": lit(0), "tie": lit(0)}),
            output,
            100_000,
            shard_bytes=1,
        )

    actual = sorted(
        read_token_files(spark, output).collect(),
        key=lambda row: (row.start, len(row.ids)),
    )

    expected = Counter(
        (doc_id, tuple(token for token in ids or [] if token is not None))
        for doc_id, ids in rows
    )
    assert Counter((row.doc_id, tuple(row.ids)) for row in actual) == expected
    assert [row.start for row in actual] == [
        0,
        *accumulate(len(row.ids) for row in actual[:-1]),
    ]
    doc_ids = [row.doc_id for row in actual if row.ids]
    assert doc_ids == [*sorted(doc_ids[:-1]), None]
    assert len(list(Path(output, "shards").iterdir())) > 20


def test_shard_ranks_ids_by_frequency_and_is_self_contained(spark, encoded, output):
    write_token_files(encoded([(1, [900, 7, 900, 8, 900, 8])]), output, 1000)
    (shard_path,) = Path(output, "shards").iterdir()
    content = shard_path.read_bytes()

    assert np.frombuffer(content, "<u4", 3, len(MAGIC) + 16).tolist() == [900, 8, 7]
    assert next(read_shard(content)).to_pylist() == [
        {"doc_id": 1, "start": 0, "ids": [900, 7, 900, 8, 900, 8]}
    ]
    with pytest.raises(ValueError, match="length"):
        next(read_shard(content[:-1]))

    # Simulate a partially written shard left behind by a lost executor.
    shard_path.with_name("0-unfinished.tokens").write_bytes(content[:20])
    assert read_token_files(spark, output).count() == 1
    with pytest.raises(FileExistsError):
        write_token_files(encoded([]), output, 1000)


def test_empty_table_round_trip(spark, encoded, output):
    write_token_files(encoded([]), f"{output}/with space", 10)
    assert read_token_files(spark, f"{output}/with space").collect() == []


def test_rejects_out_of_vocabulary_token_id(encoded, output):
    with pytest.raises(PythonException, match="not in a vocabulary"):
        write_token_files(encoded([(1, [10])]), output, 10)
