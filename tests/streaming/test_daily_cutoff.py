from tests.support.compare import assert_matches_sql, assert_same_rows, collect_rows
from tests.support.rows import at, day_at, make_trade
from tests.support.streams import drain, run_with_crash_recovery
from tradeloom.operators.bitemporal import current
from tradeloom.plans import streams_sql
from tradeloom.streaming.daily_cutoff import DailyCutoff


def make_trade_recorded_at(day, hour_offset):
    return make_trade(
        transaction_date=at(day), transaction_from=at(day, hours=hour_offset)
    )


def collect_trade_counts(totals_df):
    return sorted(collect_rows(totals_df.select("date", "trade_count")))


def test_counts_each_row_and_publishes_each_day_exactly_once(
    inbox, runner, output, awkward_dir
):
    job = DailyCutoff(output, runner)
    deliveries = inbox.in_thirds(awkward_dir, "trades", "transaction_from")
    run_with_crash_recovery(
        deliveries, runner, lambda data: job.start(current(data.stream("trades")))
    )
    job.publish_open_days()
    job.publish_open_days()

    assert_matches_sql(job.report(), streams_sql.STREAM_DAILY_CUTOFF, awkward_dir)
    published_batches = job.published.read().select("date", "batch_id").distinct()
    assert (
        published_batches.count() == published_batches.select("date").distinct().count()
    )


def test_cutoff_finalizes_day_and_evicts_its_state(inbox, runner, output):
    job = DailyCutoff(output, runner)

    def process_trades(*trades):
        drain(job.start(inbox.deliver("trades", trades).stream("trades")))

    process_trades(make_trade_recorded_at(0, 10), make_trade_recorded_at(0, 25.9))
    assert collect_trade_counts(job.published.read()) == []

    process_trades(make_trade_recorded_at(1, 2))
    assert collect_trade_counts(job.published.read()) == [(day_at(0), 2)]
    assert collect_trade_counts(job.open_days.load(1)) == [(day_at(1), 1)]

    job.publish_open_days()
    assert collect_trade_counts(job.open_days.load(1)) == []

    process_trades(make_trade_recorded_at(0, 11), make_trade_recorded_at(1, 3))
    job.publish_open_days()
    assert collect_trade_counts(job.published.read()) == [
        (day_at(0), 2),
        (day_at(1), 1),
    ]
    assert_same_rows(
        job.late.read().select("transaction_from"),
        [(at(0, hours=11),), (at(1, hours=3),)],
    )
