import pytest

from tests.support.compare import assert_same_rows, collect_rows
from tests.support.rows import at, change, make_df, make_trade
from tradeloom.operators import bitemporal, history_audit
from tradeloom.operators.deduplication import deduplicate_trades
from tradeloom.schemas import ANOMALIES, TRADE_CHANGES, schema
from tradeloom.scratch import materialize


def select_system_periods(history):
    return history.select("price_per_unit", "transaction_from", "transaction_to")


@pytest.mark.parametrize("as_of", [bitemporal.valid_as_of, bitemporal.known_as_of])
def test_periods_are_start_inclusive_and_end_exclusive(spark, as_of):
    periods = {
        "starts": (at(1), at(2)),
        "ends": (at(0), at(1)),
        "open": (at(0), None),
        "no start": (None, None),
    }
    rows = [
        make_trade(
            transaction_id=name,
            valid_from=start,
            valid_to=end,
            transaction_from=start,
            transaction_to=end,
        )
        for name, (start, end) in periods.items()
    ]
    assert collect_rows(
        as_of(make_df(spark, rows), at(1)).select("transaction_id")
    ) == [("starts",), ("open",)]


def test_late_arriving_update_is_inserted_between_existing_versions(spark):
    history = [
        make_trade(price_per_unit=1, transaction_to=at(4)),
        make_trade(price_per_unit=3, transaction_from=at(4)),
    ]
    changes = [
        change(1, "update", at(2), price_per_unit=9),
        change(2, "update", at(2), price_per_unit=2),
        change(3, "update", at(4), price_per_unit=9),
        change(4, "update", at(6), price_per_unit=4),
    ]
    updated = bitemporal.apply_updates(
        make_df(spark, history), make_df(spark, changes, TRADE_CHANGES)
    )
    expected = [
        (1, at(0), at(2)),
        (2, at(2), at(4)),
        (3, at(4), at(6)),
        (4, at(6), None),
    ]
    assert_same_rows(select_system_periods(updated), expected)


def test_deletion_does_not_extend_closed_version_or_close_later_version(spark):
    history = [
        make_trade(price_per_unit=1, transaction_to=at(1)),
        make_trade(price_per_unit=2, transaction_from=None),
        make_trade(price_per_unit=3, transaction_from=at(2)),
    ]
    deletions = make_df(spark, [change(1, "delete", at(2))], TRADE_CHANGES)
    result = bitemporal.apply_deletions(make_df(spark, history), deletions)
    assert_same_rows(
        select_system_periods(result),
        [(1, at(0), at(1)), (2, None, at(2)), (3, at(2), None)],
    )


@pytest.mark.parametrize(
    "apply", [bitemporal.apply_updates, bitemporal.apply_deletions]
)
def test_applying_changes_is_idempotent(awkward, apply):
    changes = awkward.table("trade_changes")
    applied_once = materialize(apply(awkward.table("trades"), changes), "once")
    assert_same_rows(apply(applied_once, changes), applied_once)


def test_apply_updates_supports_custom_key_and_schema(spark):
    history = make_df(
        spark,
        [{"anomaly_id": "a", "anomaly_score": 3, "transaction_from": at(0)}],
        ANOMALIES,
    )
    changelog_schema = schema(*TRADE_CHANGES[:3], *ANOMALIES[:-2])
    changes = make_df(
        spark,
        [change(1, "update", at(1), anomaly_id="a", anomaly_score=4)],
        changelog_schema,
    )
    updated = bitemporal.apply_updates(history, changes, key="anomaly_id")
    assert_same_rows(
        updated.select("anomaly_score", "transaction_to"), [(3, at(1)), (4, None)]
    )


def test_periods_are_validated_against_max_preceding_end_time(spark):
    issues = {
        (0, 5): None,
        (0, 6): "overlap",
        (1, 2): "overlap",
        (3, 4): "overlap",
        (6, 7): None,
        (8, 8): "empty",
        (9, 10): "gap",
    }
    history = make_df(
        spark,
        [
            make_trade(transaction_from=at(start), transaction_to=at(end))
            for start, end in issues
        ]
        * 2,
    )
    expected = [
        (at(start), at(end), issue) for (start, end), issue in issues.items() if issue
    ]
    assert_same_rows(
        history_audit.find_invalid_periods(history).drop("transaction_id"), expected
    )


def test_deduplication_is_idempotent(awkward):
    deduplicated = deduplicate_trades(awkward.table("trades")).drop("row_count")
    assert_same_rows(deduplicate_trades(deduplicated).drop("row_count"), deduplicated)
