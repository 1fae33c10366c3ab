from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.support.compare import assert_matches_sql, assert_same_rows
from tests.support.rows import at, change, make_df, make_trade
from tradeloom.jobs.trade_history import TradeHistory
from tradeloom.plans import history_sql
from tradeloom.schemas import SYSTEM_PERIOD, TRADE_CHANGES
from tradeloom.sources.tables import Table
from tradeloom.sources.warehouse import TRANSACTIONS
from tradeloom.streaming.warehouse_load import append_new_trades


def test_batched_changes_match_single_run_even_after_failure(
    warehouse, awkward, monkeypatch
):
    history = TradeHistory(warehouse)
    changes = awkward.table("trade_changes")
    warehouse.store(TRANSACTIONS, awkward.table("trades"))
    history.amend(changes.filter("change_id % 3 = 0"))
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(Table, "create", lambda _: 1 / 0)
        history.fold()
    history.amend(changes.filter("change_id % 2 = 0"))
    history.fold()
    history.amend(changes.filter("change_id % 2 = 1 AND change_id % 3 <> 0"))
    assert_matches_sql(history.read(), history_sql.AMEND_HISTORY, awkward.path)
    history.fold()
    assert_matches_sql(
        warehouse.table(TRANSACTIONS).read(), history_sql.AMEND_HISTORY, awkward.path
    )


def test_late_update_and_redelivered_message_do_not_restore_deleted_trade(
    spark, warehouse
):
    history = TradeHistory(warehouse)
    trades = make_df(spark, [make_trade()])
    append_new_trades(trades, warehouse)
    for change_row in (
        change(1, "delete", at(16)),
        change(2, "update", at(15), price_per_unit=3),
    ):
        history.amend(make_df(spark, [change_row], TRADE_CHANGES))
        history.fold()
    append_new_trades(trades, warehouse)
    assert_same_rows(
        warehouse.table(TRANSACTIONS).read().select(*SYSTEM_PERIOD),
        [(at(0), at(15)), (at(15), at(16))],
    )


def test_amend_writes_one_row_per_change_regardless_of_history_size(warehouse, awkward):
    warehouse.store(TRANSACTIONS, awkward.table("trades"))
    files_before = set(Path(warehouse.root).rglob("*.parquet"))
    TradeHistory(warehouse).amend(
        awkward.table("trade_changes").filter("change_type = 'update'").limit(100)
    )
    new_files = set(Path(warehouse.root).rglob("*.parquet")) - files_before
    assert sum(pq.read_metadata(file).num_rows for file in new_files) == 100
