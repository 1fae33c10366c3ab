from tests.support.compare import assert_matches_sql, run_sql
from tests.support.streams import run_with_crash_recovery
from tradeloom.operators.detectors import compute_volume_baselines
from tradeloom.plans import streams_sql
from tradeloom.streaming.enrichment import Enrichment, start_volume_alerts


def test_routes_enriched_and_orphan_trades_to_separate_tables(
    spark, inbox, runner, output, awkward
):
    job = Enrichment(spark, output)
    dimensions = (awkward.table("securities"), awkward.table("regions"))
    deliveries = inbox.in_thirds(awkward.path, "trades")
    run_with_crash_recovery(
        deliveries,
        runner,
        lambda data: job.start(data.stream("trades"), *dimensions, runner),
    )

    expected = run_sql(streams_sql.STREAM_ENRICH, awkward.path)
    assert_matches_sql(
        job.trades.read().select(*expected.column_names),
        streams_sql.STREAM_ENRICH,
        awkward.path,
    )
    orphans_df = spark.read.parquet(f"{output}/destination=orphans")
    assert orphans_df.count() == expected["destination"].to_pylist().count("orphans")


def test_volume_alerts_are_emitted_exactly_once(spark, inbox, runner, output, awkward):
    baselines = compute_volume_baselines(awkward.current_trades())
    deliveries = inbox.in_thirds(awkward.path, "topic_messages")
    run_with_crash_recovery(
        deliveries,
        runner,
        lambda data: start_volume_alerts(data.topic(), baselines, output, runner),
    )
    assert_matches_sql(
        spark.read.parquet(output), streams_sql.STREAM_VOLUME_ALERTS, awkward.path
    )
