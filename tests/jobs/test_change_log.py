from tests.support.compare import assert_matches_sql, assert_same_rows
from tests.support.rows import at, change, make_df, day_at, make_trade, make_trade_id
from tradeloom.jobs import change_log
from tradeloom.operators.corrections import compute_rolling_closes
from tradeloom.plans import history_sql
from tradeloom.schemas import TRADE_CHANGES


def test_merge_current_trades_is_idempotent_and_independent_of_batching(
    warehouse, awkward
):
    changes = awkward.table("trade_changes")
    change_log.seed_current_trades(warehouse, awkward.table("trades"))
    for batch_filter in ("change_id < 200", "change_id >= 200", "true"):
        change_log.merge_current_trades(warehouse, changes.filter(batch_filter))
    assert_matches_sql(
        change_log.read_current_trades(warehouse),
        history_sql.UPSERT_CURRENT_TRADES,
        awkward.path,
    )


def test_corrections_propagate_to_dependent_days(spark, warehouse):
    def make_trade_fields(day, price):
        return {
            "transaction_id": make_trade_id(day),
            "transaction_date": at(day),
            "price_per_unit": price,
        }

    original_rows = [
        make_trade(**make_trade_fields(day, 10 + day)) for day in range(10)
    ]
    change_rows = [
        change(1, "update", at(20), **make_trade_fields(0, 5)),
        change(2, "delete", at(20), **make_trade_fields(9, None)),
    ]
    trades = make_df(spark, original_rows)
    changes = make_df(spark, change_rows, TRADE_CHANGES)
    change_log.write_rolling_roi(warehouse, trades)

    roi_changes = change_log.update_rolling_roi(warehouse, trades, changes).select(
        "date", "action"
    )
    assert_same_rows(
        roi_changes,
        [(day_at(0), "changed"), (day_at(7), "changed"), (day_at(9), "removed")],
    )
    corrected_trades = make_df(
        spark, [make_trade(**make_trade_fields(0, 5)), *original_rows[1:9]]
    )
    assert_same_rows(
        warehouse.table(change_log.ROLLING_ROI).read(),
        compute_rolling_closes(corrected_trades),
    )
    assert change_log.update_rolling_roi(warehouse, trades, changes).isEmpty()
