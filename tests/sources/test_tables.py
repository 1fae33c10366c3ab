from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, date_add, lit, raise_error

from tests.support.compare import assert_same_rows, list_data_files, collect_rows
from tests.support.rows import add_parquet_file, at, make_df, day_at, make_trade
from tradeloom.schemas import TRADES, UNROUNDED_METRICS
from tradeloom.scratch import materialize
from tradeloom.sources import tables
from tradeloom.sources.files import write_files
from tradeloom.sources.tables import TableSpec
from tradeloom.sources.warehouse import TRANSACTION_METRICS, TRANSACTIONS


def make_trade_on_day(trade_id, day):
    return make_trade(
        transaction_id=trade_id, transaction_date=None if day is None else at(day)
    )


def test_unwritten_table_reads_as_empty(warehouse):
    assert warehouse.table(TRANSACTIONS).read([day_at(0)]).isEmpty()


def test_store_rounds_decimals_and_writes_null_on_overflow(spark, warehouse):
    rows = [
        {"date": day_at(0), "average_trade_volume": 2 / 3, "trade_volume_std_dev": 1e16}
    ]
    stored_df = warehouse.store(
        TRANSACTION_METRICS, make_df(spark, rows, UNROUNDED_METRICS)
    )
    assert collect_rows(stored_df) == [
        (None, None, day_at(0), Decimal("0.66667"), None, None)
    ]


def test_store_overwrites_all_existing_rows(spark, warehouse):
    warehouse.store(
        TRANSACTIONS,
        make_df(spark, [make_trade_on_day("a", 0), make_trade_on_day("b", 1)]),
    )
    new_df = make_df(spark, [make_trade_on_day("c", 1)])
    assert_same_rows(warehouse.store(TRANSACTIONS, new_df), new_df)


def test_replace_preserves_existing_rows_when_source_query_fails(
    spark, warehouse, awkward
):
    existing_df = make_df(spark, [make_trade_on_day("a", 0)])
    table = warehouse.table(TRANSACTIONS)
    table.replace(existing_df)
    with pytest.raises(PySparkException, match="made-up failure"):
        table.replace(
            awkward.table("trades").withColumn(
                "trade_type", raise_error("made-up failure")
            )
        )
    assert_same_rows(table.read(), existing_df)


def test_append_does_not_commit_temp_files_from_aborted_write(spark, warehouse):
    table = warehouse.table(TRANSACTIONS)
    stale_task_dir = Path(
        table.path,
        "_temporary/0/task_20250106_0001_m_000000",
        f"trade_date={day_at(0)}",
    )
    add_parquet_file(stale_task_dir, [make_trade_on_day("a", 0)], TRADES)
    table.append(make_df(spark, [make_trade_on_day("a", 0)]))
    assert table.read().count() == 1


def test_merge_moves_and_deletes_rows_without_rewriting_unaffected_partitions(
    spark, warehouse
):
    table = warehouse.table(TRANSACTIONS)
    table.replace(
        make_df(
            spark,
            [
                make_trade_on_day("moved", 0),
                make_trade_on_day("kept", 1),
                make_trade_on_day(None, 1),
                make_trade_on_day("far", 2),
            ],
        )
    )
    unaffected_files = list_data_files(table, day_at(2))

    merge_keys = make_df(
        spark, [make_trade_on_day("moved", 0), make_trade_on_day(None, 0)]
    ).select("transaction_id")
    table.merge(
        make_df(spark, [make_trade_on_day("moved", None), make_trade_on_day("new", 3)]),
        merge_keys,
    )

    expected = [
        make_trade_on_day("moved", None),
        make_trade_on_day("kept", 1),
        make_trade_on_day("far", 2),
        make_trade_on_day("new", 3),
    ]
    assert_same_rows(table.read(), make_df(spark, expected))
    assert list_data_files(table, day_at(2)) == unaffected_files


def test_next_write_restores_partition_lost_during_merge_commit(
    spark, warehouse, monkeypatch
):
    table = warehouse.table(TRANSACTIONS)
    closed_version = make_trade(transaction_id="closed", transaction_to=at(1))
    table.replace(make_df(spark, [closed_version, make_trade_on_day("old", 0)]))

    def truncate_partition_and_fail(*_, **__):
        write_files(
            make_df(spark, []), f"{table.path}/trade_date={day_at(0)}", "replace"
        )
        raise OSError("made-up stop")

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(tables, "write_balanced", truncate_partition_and_fail)
        table.merge(
            make_df(spark, [make_trade_on_day("new", 0)]),
            make_df(spark, [make_trade_on_day("old", 0)]).select("transaction_id"),
        )
    assert table.read().isEmpty()

    for trade_id in ("later", "last"):
        table.append(make_df(spark, [make_trade_on_day(trade_id, 0)]))
    assert_same_rows(
        table.read(),
        make_df(
            spark,
            [
                closed_version,
                *(
                    make_trade_on_day(trade_id, 0)
                    for trade_id in ("new", "later", "last")
                ),
            ],
        ),
    )


def make_two_day_df(spark, num_rows):
    date_col = date_add(lit(day_at(0)), (col("id") % 2).cast("int"))
    return materialize(
        spark.range(num_rows, numPartitions=2).withColumn("date", date_col), "numbers"
    )


def test_large_replace_from_files_writes_zstd_without_shuffle(
    spark, warehouse, monkeypatch
):
    df = make_two_day_df(spark, 20_000)
    table = warehouse.table(TableSpec("numbers", df.schema, "date"))
    monkeypatch.setattr(
        tables,
        "write_balanced",
        lambda *_, **__: pytest.fail("The rows were shuffled."),
    )
    table.replace(df, from_files=True)
    assert_same_rows(table.read(), df)
    files = Path(table.path).glob("*/*.parquet")
    assert {
        pq.read_metadata(file).row_group(0).column(0).compression for file in files
    } == {"ZSTD"}


def test_small_replace_from_files_writes_one_file_per_partition(spark, warehouse):
    df = make_two_day_df(spark, 100)
    table = warehouse.table(TableSpec("numbers", df.schema, "date"))
    table.replace(df, from_files=True)
    assert len(table.read().inputFiles()) == 2


def test_large_merge_copies_from_journal_without_shuffle(spark, warehouse, monkeypatch):
    df = make_two_day_df(spark, 40_000)
    table = warehouse.table(TableSpec("numbers", df.schema, "date"))
    table.replace(df)
    monkeypatch.setattr(
        tables,
        "write_balanced",
        lambda *_, **__: pytest.fail("The rows were shuffled."),
    )
    table.merge(df.filter("id = 0"), df.filter("id < 2").select("id"))
    assert_same_rows(table.read(), df.filter("id != 1"))
