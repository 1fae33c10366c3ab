"""End-to-end CLI tests that run commands in the order a new installation would."""

import pytest

from tests.support.compare import assert_same_rows
from tests.support.rows import (
    add_parquet_file,
    at,
    change,
    make_df,
    line,
    day_at,
    make_trade_id,
)
from tradeloom import cli
from tradeloom.schemas import TRADE_CHANGES


@pytest.fixture
def run(spark, tmp_path, awkward_dir, monkeypatch):
    """Return a CLI runner that expands ``./`` to ``tmp_path`` and ``data/`` to the input directory."""
    monkeypatch.setattr(cli, "build_session", lambda name: spark)
    (tmp_path / "files").mkdir()
    lines = [
        line(
            transaction_id=make_trade_id(day),
            transaction_date=at(day),
            trade_volume=day**2,
        )
        for day in range(5)
    ]
    (tmp_path / "files" / "desk.csv").write_text("\n".join(lines))

    def run_command(command):
        return cli.main(
            command.replace("./", f"{tmp_path}/")
            .replace(" data/", f" {awkward_dir}/")
            .split()
        )

    assert (
        run_command("publish --files ./files --topic ./topic --deliveries ./deliveries")
        == 0
    )
    return run_command


def test_pipeline_builds_derived_tables_and_scores_from_files(spark, run, tmp_path):
    warehouse_args = "--warehouse ./warehouse --database command_line"
    securities_arg = "--securities data/security_listings.parquet"
    regions_arg = "--regions data/region_listings.parquet"
    add_parquet_file(
        tmp_path / "changes", [change(1, "delete", at(10.5))], TRADE_CHANGES
    )
    commands = [
        f"bootstrap {warehouse_args} {securities_arg} {regions_arg}",
        f"load-securities {warehouse_args} {securities_arg} --upsert",
        f"load-regions {warehouse_args} {regions_arg}",
        f"load-warehouse {warehouse_args} --topic ./topic --checkpoint ./checkpoint --drain",
        f"rebuild {warehouse_args} --as-of {day_at(10)}",
        f"apply-changes {warehouse_args} --changes ./changes",
        f"end-of-day {warehouse_args} --day {day_at(10)}",
        f"train --warehouse ./warehouse --model ./model --before {day_at(4)} --kind kmeans",
        f"score {warehouse_args} --model ./model --first-day {day_at(4)} --as-of {day_at(11)}",
        f"cycle {warehouse_args} --topic ./topic --checkpoint ./new-checkpoint --as-of {day_at(12)}",
        f"reported --warehouse ./warehouse --known-at {day_at(11)} --valid-at {day_at(4)} --output ./reported",
    ]
    assert [run(command) for command in commands] == [0] * len(commands)
    dates_df = spark.sql("SELECT date FROM command_line.historical_prices")
    assert_same_rows(dates_df, [(day_at(day),) for day in range(1, 5)])
    assert_same_rows(
        spark.sql("SELECT date, anomaly_type FROM command_line.anomalies"),
        [(day_at(4), "kmeans_outlier")],
    )
    reported_df = spark.read.parquet(str(tmp_path / "reported")).select(
        "table_name", "valid_then"
    )
    assert_same_rows(reported_df, [("performance_metrics", True), ("anomalies", True)])


@pytest.mark.parametrize(
    ("command", "table", "table_format"),
    [
        ("land --topic ./topic --drain", "", "csv"),
        ("land-validated --topic ./topic --drain", "trades", "csv"),
        ("fan-out --topic ./topic --drain", "table", "parquet"),
        ("archive --topic ./topic --drain --table-format orc", "", "orc"),
        ("validate-stream --topic ./topic --drain", "passed", "parquet"),
        ("ingest-run --topic ./topic --run-no 1", "messages", "parquet"),
        ("load-files --files ./files", "", "parquet"),
    ],
)
def test_ingest_commands_write_all_trades(
    spark, run, tmp_path, command, table, table_format
):
    assert run(f"{command} --output ./output --checkpoint ./checkpoint") == 0
    assert (
        spark.read.format(table_format).load(str(tmp_path / "output" / table)).count()
        == 5
    )


def test_load_external_writes_through_connector(spark, run, tmp_path):
    make_df(spark, []).write.orc(str(tmp_path / "table"))
    connector_args = "--connector orc --options path=./table compression=zstd"
    assert (
        run(
            f"load-external --topic ./topic {connector_args} --checkpoint ./checkpoint --drain"
        )
        == 0
    )
    assert spark.read.orc(str(tmp_path / "table")).count() == 5


@pytest.mark.parametrize("job", ["daily-cutoff", "history"])
def test_follow_resumes_from_checkpoint_without_changing_output(run, tmp_path, job):
    def run_follow():
        assert (
            run(
                f"follow --job {job} --data data/ --output ./output --checkpoint ./checkpoint --drain"
            )
            == 0
        )
        return sorted((tmp_path / "output").rglob("*.parquet"))

    files = run_follow()
    assert files and run_follow() == files


def test_validate_sets_exit_code(run, capsys):
    assert run("validate --topic ./topic") == 0
    run("publish --files ./files --topic ./topic --deliveries ./deliveries")
    assert run("validate --topic ./topic") == 1
    assert "FAILED unique(transaction_id): 10 of 10 failed" in capsys.readouterr().out


def test_validate_files_reports_results_per_file(spark, run, tmp_path):
    assert run("validate-files --files ./files --output ./sound") == 0
    (tmp_path / "files" / "faulty.csv").write_text(f"\n{line(trade_type='BUY')}")
    assert run("validate-files --files ./files --output ./checked") == 1
    failures_df, summary_df = (
        spark.read.parquet(str(tmp_path / "checked" / name))
        for name in ("failures", "verdicts")
    )
    assert_same_rows(
        failures_df, [("faulty.csv", 2, "in_set", "trade_type", "BUY", 1, 1)]
    )
    assert_same_rows(summary_df, [("desk.csv", 0, True), ("faulty.csv", 1, False)])


def test_rejected_lines_can_be_resent(run):
    target_args = "--topic ./small --deliveries ./refused"
    assert run(f"publish --files ./files {target_args} --max-message-bytes 9") == 1
    assert run(f"resend {target_args}") == 0
    assert run("validate --topic ./small") == 0


def test_tail_with_drain_terminates(spark, run):
    assert run(f"tail --topic ./topic --since {day_at(0)} --drain") == 0
    assert not spark.streams.active


def test_query_runs_plan_by_name(run, capsys):
    assert run("query --plan delivery_report --data data/") == 0
    assert "gap_count" in capsys.readouterr().out


def test_missing_warehouse_raises_error(run):
    with pytest.raises(FileNotFoundError, match="run bootstrap first"):
        run(f"end-of-day --warehouse ./nowhere --day {day_at(0)}")
