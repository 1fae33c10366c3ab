"""Command-line interface. Each subcommand's options are derived from its function signature in ``commands``."""

import argparse
import inspect
import logging
import signal
from collections.abc import Sequence
from datetime import UTC, date, datetime, timedelta

from tradeloom.commands import COMMANDS
from tradeloom.models.saved import MODEL_KINDS
from tradeloom.plans.catalog import discover_plans
from tradeloom.session import build_session
from tradeloom.streaming.followers import STREAMING_JOBS


def instant(text: str) -> datetime:
    """Parse an ISO date or timestamp, defaulting to UTC if it has no offset."""
    parsed = datetime.fromisoformat(text)
    return parsed if parsed.tzinfo else parsed.replace(tzinfo=UTC)


def seconds(text: str) -> timedelta:
    """Parse a duration given in seconds."""
    return timedelta(seconds=float(text))


def setting(text: str) -> tuple[str, str]:
    """Parse a ``key=value`` pair."""
    key, value = text.split("=", 1)
    return key, value


_OPTIONS = {
    "as_of": {
        "type": instant,
        "help": "instant as of which results are computed and recorded",
    },
    "before": {"type": date.fromisoformat, "help": "first day not to train on"},
    "changes": {"help": "change log, as Parquet"},
    "checkpoint": {
        "help": "folder for the job's progress; give the same one to resume"
    },
    "connector": {"help": "Spark format of the target, such as jdbc"},
    "data": {"help": "folder of input tables"},
    "database": {"help": "catalog database through which SQL sees the warehouse"},
    "day": {"type": date.fromisoformat, "help": "business day, in UTC"},
    "deliveries": {"help": "folder for the record of attempts and refused lines"},
    "drain": {"action": "store_true", "help": "process what is there, then stop"},
    "files": {"help": "folder of headerless CSV trade files"},
    "first_day": {"type": date.fromisoformat, "help": "first trade day to process"},
    "fold": {
        "action": "store_true",
        "help": "rewrite the affected days at once, so that SQL sees the changes",
    },
    "interval": {"type": seconds, "help": "seconds between batches"},
    "job": {"choices": list(STREAMING_JOBS), "help": "streaming job to run"},
    "kind": {"choices": list(MODEL_KINDS), "help": "kind of model"},
    "known_at": {
        "type": instant,
        "help": "instant at which the figures had been reported",
    },
    "landing": {"help": "landing folder of partitioned CSV"},
    "max_message_bytes": {"type": int, "help": "largest value that the topic accepts"},
    "model": {"help": "folder of a stored detector"},
    "options": {
        "type": setting,
        "nargs": "+",
        "metavar": "KEY=VALUE",
        "help": "the connector's options",
    },
    "output": {"help": "folder to write to"},
    "plan": {
        "choices": list(discover_plans()),
        "metavar": "NAME",
        "help": "one of: %(choices)s",
    },
    "quiet": {"action": "store_true", "help": "do not show batches on the console"},
    "regions": {"help": "full extract of regions, as Parquet"},
    "run_no": {"type": int, "help": "the scheduler's number for this run"},
    "securities": {"help": "full extract of securities, as Parquet"},
    "since": {"type": instant, "help": "instant at which to join the topic"},
    "table_format": {"help": "parquet, or delta where it is installed"},
    "topic": {
        "help": "kafka://host:port[/topic][?option=value], or a folder of messages"
    },
    "upsert": {
        "action": "store_true",
        "help": "merge by name, keeping every stored id",
    },
    "valid_at": {
        "type": instant,
        "help": "instant for which figures are marked as valid",
    },
    "warehouse": {"help": "folder of the warehouse tables"},
}


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(
        "tradeloom", description="Trade ingest and analytics on Spark."
    )
    subcommands = parser.add_subparsers(metavar="COMMAND", required=True)
    for command in COMMANDS:
        summary = inspect.getdoc(command)
        subparser = subcommands.add_parser(
            _to_kebab_case(command.__name__), help=summary, description=summary
        )
        subparser.set_defaults(command=command)
        for parameter in list(inspect.signature(command).parameters.values())[1:]:
            required = parameter.default is parameter.empty
            option_kwargs = (
                {"required": True} if required else {"default": parameter.default}
            )
            subparser.add_argument(
                f"--{_to_kebab_case(parameter.name)}",
                **option_kwargs,
                **_OPTIONS[parameter.name],
            )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code."""
    arguments = vars(build_parser().parse_args(argv))
    command = arguments.pop("command")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("tradeloom").setLevel(logging.INFO)
    spark = build_session(f"tradeloom {_to_kebab_case(command.__name__)}")
    try:
        return command(spark, **arguments) or 0
    except KeyboardInterrupt:
        return 128 + signal.SIGINT


def _to_kebab_case(name: str) -> str:
    return name.replace("_", "-")
