"""Tests for live tables. The edge-case tables are stored in random order, so events arrive out of order."""

from tests.support.compare import assert_matches_sql, assert_same_rows, collect_rows
from tests.support.rows import at, change, day_at, make_trade
from tests.support.streams import drain, delete_last_commit, run_with_crash_recovery
from tradeloom.jobs.trade_history import TradeHistory
from tradeloom.operators.bitemporal import current
from tradeloom.plans import streams_sql
from tradeloom.sources.warehouse import TRANSACTIONS
from tradeloom.streaming import live_tables


def test_live_summary_matches_batch_result(inbox, runner, warehouse, awkward):
    table = warehouse.table(live_tables.LIVE_SUMMARY)
    regions = awkward.table("regions")

    def start_query(data):
        return live_tables.start_live_summary(
            current(data.stream("trades")), regions, table, runner
        )

    run_with_crash_recovery(
        inbox.in_thirds(awkward.path, "trades"), runner, start_query
    )
    assert_matches_sql(table.read(), streams_sql.STREAM_SUMMARY, awkward.path)


def test_live_bars_match_batch_result(inbox, runner, warehouse, awkward):
    table = warehouse.table(live_tables.LIVE_BARS)

    def start_query(data):
        return live_tables.start_live_bars(
            current(data.stream("trades")), table, runner
        )

    run_with_crash_recovery(
        inbox.in_thirds(awkward.path, "trades"), runner, start_query
    )
    assert_matches_sql(
        table.read().drop("first_trade", "last_trade"),
        streams_sql.STREAM_PRICE_BARS,
        awkward.path,
    )


def test_replay_restores_partition_emptied_by_crash(inbox, runner, warehouse):
    table = warehouse.table(live_tables.LIVE_BARS)
    for price in (1, 2):
        trades = inbox.deliver("trades", [make_trade(price_per_unit=price)]).stream(
            "trades"
        )
        drain(live_tables.start_live_bars(trades, table, runner))

    table.overwrite_partitions(table.read().limit(0), emptied=[day_at(0)])
    delete_last_commit(runner)
    drain(live_tables.start_live_bars(trades, table, runner))
    assert collect_rows(
        table.read().select("open_price", "closing_price", "trade_count")
    ) == [(1, 2, 2)]


def test_live_history_matches_batch_result(inbox, runner, warehouse, awkward):
    history = TradeHistory(warehouse)
    warehouse.store(TRANSACTIONS, awkward.table("trades"))

    def start_query(data):
        return live_tables.start_live_history(
            data.stream("trade_changes"), history, runner, fold_every=2
        )

    run_with_crash_recovery(
        inbox.in_thirds(awkward.path, "trade_changes"), runner, start_query
    )
    assert_matches_sql(
        history.read(), streams_sql.STREAM_BITEMPORAL_MERGE, awkward.path
    )


def test_live_history_handles_delete_arriving_before_insert(inbox, runner, warehouse):
    history = TradeHistory(warehouse)
    for change_event in (change(2, "delete", at(9)), change(1, "insert", at(1))):
        changes = inbox.deliver("trade_changes", [change_event]).stream("trade_changes")
        drain(live_tables.start_live_history(changes, history, runner))
    assert_same_rows(
        history.read().select("transaction_from", "transaction_to"), [(at(1), at(9))]
    )
