"""Generate input tables from small pools of edge-case values, so that ties and edge cases occur together.

All IDs, names and deliberately malformed strings are synthetic test data.
"""

import csv
import io
import json
import random
import re
from datetime import UTC, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq

from tests.support.rows import (
    make_arrow_table,
    message,
    format_source_value,
    make_trade_id,
)
from tradeloom.schemas import TRADE_COLUMNS
from tradeloom.sources.data_folder import INPUT_TABLES

MICROSECOND = timedelta(microseconds=1)

# These dates span year and month boundaries, the start of US daylight saving time and the plans' default timestamps.
_DAYS = (
    "2024-12-30 2024-12-31 2025-01-01 2025-01-20 2025-01-29 2025-01-30 2025-01-31 2025-02-01 2025-02-12 "
    "2025-02-14 2025-02-15 2025-02-28 2025-03-01 2025-03-09 2025-03-10 2025-03-13 2025-03-14 2025-03-15"
)
DAYS = [datetime.fromisoformat(day).replace(tzinfo=UTC) for day in _DAYS.split()]
TIMES_OF_DAY = [timedelta(hours=hours) for hours in (0, 2, 4.5, 21)] + [
    timedelta(days=1) - MICROSECOND
]
DELAYS = [
    timedelta(0),
    MICROSECOND,
    timedelta(seconds=61),
    timedelta(hours=26),
    timedelta(days=14),
    timedelta(days=29),
]

SECURITIES = ["s0"] * 4 + ["s1", "s2", "s3", "S1", "", "unlisted", None]
REGIONS = ["r0"] * 6 + ["r1", "r2", "r3", "", "unlisted", None]
EDGE_CASE_IDS = [
    None,
    "",
    "  ",
    "\t",
    "x",
    f" {make_trade_id(1)}",
    make_trade_id(1).upper(),
    "\U0001f600",
    "\uff5e",
]
EDGE_CASE_AMOUNTS = [None, "0", "-5", "0.00001", "1234.56789", "7000"]
MAX_AMOUNT = "999999999999999.99999"

EDGE_CASE_TIMESTAMP_STRINGS = [
    "2025-02-30 10:00:00",
    "2025-03-14 24:00:00",
    "2025-03-14 23:59:60",
    "0000-00-00 00:00:00",
    "2025-03-14",
    "2025-03-14T10:00:00",
    "2025-03-14T23:30:00.5-05:00",
    "2025-03-14 10:00:00Z",
    "2025-03-14 10:00:00.1234560",
    "14/03/2025 10:00",
    "now",
]
EDGE_CASE_AMOUNT_STRINGS = [
    "1.000005",
    "-1.000005",
    "-0.000001",
    "007",
    MAX_AMOUNT,
    MAX_AMOUNT + "5",
    "1" * 45,
    "1e3",
    "+1",
    ".5",
    "5.",
    " 5",
    "NaN",
    "\uff11\uff12",
]
EDGE_CASE_TEXTS = [
    " padded ",
    '"quoted"',
    'a "b',
    "back\\slash\\",
    "#hash",
    "a, b",
    "007",
    "null",
    "../up/=%2F:*",
    "__HIVE_DEFAULT_PARTITION__",
    "_other",
    "Île \U0001f600",
    "long " * 200,
]
CONTROL_CHAR_TEXTS = [
    "two\nlines",
    "buy\n",
    "car\rriage",
    "both\r\n",
    "\r",
    "nul\x00",
    "\ufeffmarked",
]
MALFORMED_JSON = [
    "",
    "null",
    "[]",
    '[{"transaction_id":"a"}]',
    '{"a":1} x',
    "{}{}",
    "{},{}",
    "{}]",
    "{'a':1}",
    '{"a":',
]


def write_tables(output_dir: Path, **rows_by_table: list[dict]) -> str:
    """Write all input tables as Parquet and return the directory path. Unspecified tables are empty."""
    for name, schema in INPUT_TABLES.items():
        pq.write_table(
            make_arrow_table(rows_by_table.get(name, []), schema),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


def write_edge_case_tables(output_dir: Path, seed: int) -> str:
    """Generate all input tables, write their rows in random order and return the directory path."""
    generator = _TableGenerator(seed)
    rows_by_table = {}
    for name in INPUT_TABLES:
        rows_by_table[name] = list(getattr(generator, name)())
        generator.random.shuffle(rows_by_table[name])
    return write_tables(output_dir, **rows_by_table)


class _TableGenerator:
    """Seeded row generator with one method named after each input table."""

    def __init__(self, seed: int) -> None:
        self.random = random.Random(seed)
        self.pick = self.random.choice
        self.history = [self._version() for _ in range(1500)]
        self.history += [self._variation(self.pick(self.history)) for _ in range(300)]

    def trades(self):
        return self.history

    def trade_changes(self):
        for change_id in range(400):
            version = (
                self._variation(self.pick(self.history))
                if self._chance(0.4)
                else self._version()
            )
            change = version | {
                "change_id": change_id,
                "change_type": self.pick(
                    ["insert", "update", "update", "delete", "UPDATE"]
                ),
                "recorded_at": version["transaction_from"] or self._instant(),
                "transaction_id": version["transaction_id"] or "",
            }
            yield from [change] * self.pick([1, 1, 2])
            if self._chance(0.2):
                conflicting_fields = {
                    "change_id": 1000 + change_id,
                    "change_type": self.pick(["update", "delete"]),
                }
                yield change | conflicting_fields | {"price_per_unit": 3}

    def topic_messages(self):
        for topic, make_payload in [
            ("transactionlog", self._record),
            ("providerlog", self._json),
            ("Other", str),
        ]:
            payloads = [make_payload() for _ in range(450)]
            for partition, first_offset in enumerate([0, 60, 2**40]):
                for offset_delta in sorted(self.random.sample(range(220), 200)):
                    sent_at = DAYS[-1] + timedelta(
                        days=self.pick([3, 4, 5, 10][: partition * 2 + 1])
                    )
                    yield message(
                        first_offset + offset_delta,
                        self.pick(payloads),
                        topic=topic,
                        partition_id=partition,
                        msg_timestamp=sent_at
                        + self.pick(
                            [-MICROSECOND, timedelta(0), timedelta(minutes=59)]
                        ),
                        msg_key=self.pick([None, b"", "clé".encode()]),
                    )

    def trade_file_lines(self):
        for file_name in ["desk0.csv", "desk1.csv", "007", "_büro a/b=c.csv"]:
            for line_no in range(1, 81):
                buffer = io.StringIO()
                quoting = self.pick([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
                csv.writer(buffer, quoting=quoting, lineterminator="").writerow(
                    self._fields(EDGE_CASE_TEXTS)
                )
                line = (
                    self.pick(["", "  ", '""', ",", "\ufeffmarked"])
                    if self._chance(0.1)
                    else buffer.getvalue()
                )
                yield {"file_name": file_name, "line_no": line_no, "line_text": line}

    def securities(self):
        return [
            {"security_id": security_id} | self._listing()
            for security_id in ["s0", "s1", "s2", "s3", "", *"abcdefgh"]
        ]

    def security_listings(self):
        listings = [self._listing() for _ in range(12)]
        return [*listings, *listings[:3], self._listing() | {"security_name": "New"}]

    def regions(self):
        names_by_id = {
            "r0": "Midlora",
            "r1": "Midlora",
            "r2": "midlora",
            "r3": None,
            "": "Île-Dorane",
        }
        return [
            {
                "region_id": region_id,
                "region_name": name,
                "country": self.pick(["A", "B", None]),
            }
            for region_id, name in names_by_id.items()
        ]

    def region_listings(self):
        names = ["a:b", "a", "b", "", "null", "d'Or", None]
        return [
            {"region_name": self.pick(names), "country": self.pick(names)}
            for _ in range(60)
        ]

    def broker_offsets(self):
        for sample in self._samples():
            end_offset = self.pick([None, -1]) if self._chance(0.02) else 5000
            yield from [sample | {"end_offset": end_offset}] * self.pick([1, 1, 3])

    def consumer_offsets(self):
        for group in ["transactiongroup", "auditgroup"]:
            for sample in self._samples():
                committed_offset = self.pick(
                    [None, -1, 4000, 6000] if self._chance(0.05) else [0, 2000, 3999]
                )
                yield from [
                    sample
                    | {"consumer_group": group, "committed_offset": committed_offset}
                ] * self.pick([1, 2])

    def job_attempts(self):
        for job_name in ["load", "Load", ""]:
            for run_id in range(60):
                for attempt_no in self.random.sample(
                    [1, 2, 3], self.pick([1, 1, 2, 3])
                ):
                    scheduled_at = DAYS[-1] + timedelta(
                        minutes=5 * self.pick([*range(60, 90), 400, 900])
                    )
                    duration = timedelta(seconds=self.pick([-1, 10, 600, 600.000001]))
                    yield {
                        "run_id": run_id,
                        "job_name": job_name,
                        "attempt_no": attempt_no,
                        "scheduled_at": scheduled_at + MICROSECOND * self._chance(0.1),
                        "started_at": self.pick([scheduled_at, scheduled_at, None]),
                        "ended_at": self.pick(
                            [scheduled_at + duration, scheduled_at + duration, None]
                        ),
                        "attempt_status": self.pick(
                            ["succeeded", "succeeded", "failed", "Succeeded", None]
                        ),
                        "error_text": self.pick([None, "", "first line\nsecond line"]),
                    }

    def _chance(self, probability: float) -> bool:
        return self.random.random() < probability

    def _listing(self) -> dict:
        return {
            "security_name": self.pick(
                ["Acme", "Acme ", "acme", 'Ölwerk "A"', "Zed", "", None]
            ),
            "security_type": self.pick(["stock", "bond", None]),
            "sector": self.pick(["Energy", "Energy", "energy", None]),
        }

    def _instant(self) -> datetime:
        return self.pick(DAYS) + self.pick(TIMES_OF_DAY)

    def _amount(self, typical_range: range) -> Decimal | None:
        text = (
            self.pick(EDGE_CASE_AMOUNTS)
            if self._chance(0.08)
            else f"{self.pick(typical_range)}.{self.pick([0, 37, 901])}"
        )
        return text and Decimal(text)

    def _version(self) -> dict:
        traded_at = self._instant()
        recorded_at = traded_at + self.pick(DELAYS)
        volume = self._amount(range(90, 110))
        price = self._amount(range(19, 23))
        value = round((volume or 0) * (price or 0), 5) + Decimal(
            self.pick(["0", "0", "0.01", "-0.01001"])
        )
        valid_id = make_trade_id(
            self.pick([0, self.random.randrange(900), self.random.randrange(900)])
        )
        version = {
            "transaction_id": (
                self.pick(EDGE_CASE_IDS) if self._chance(0.1) else valid_id
            ),
            "transaction_date": traded_at,
            "security_id": self.pick(SECURITIES),
            "region_id": self.pick(REGIONS),
            "trade_volume": volume,
            "trade_value": Decimal(MAX_AMOUNT) if self._chance(0.005) else value,
            "security_type": self.pick(["stock", "stock", "bond", "Stock", ""]),
            "trade_type": self.pick(["buy", "sell"] * 4 + ["BUY"]),
            "price_per_unit": price,
            "valid_from": traded_at,
            "valid_to": self.pick(
                [None, self._instant(), traded_at + self.pick(DELAYS)]
            ),
            "transaction_from": recorded_at,
            "transaction_to": self.pick(
                [None, None, None, self._instant(), recorded_at + self.pick(DELAYS)]
            ),
        }
        return {
            column: None if self._chance(0.03) else value
            for column, value in version.items()
        }

    def _variation(self, version: dict) -> dict:
        other_version = self._version()
        changed_fields = {
            column: other_version[column]
            for column in self.random.sample(TRADE_COLUMNS[1:], self.pick([0, 1, 2]))
        }
        successor_fields = {
            "transaction_from": version["transaction_to"],
            "transaction_to": None,
        }
        return (
            version | changed_fields | (successor_fields if self._chance(0.3) else {})
        )

    def _texts(self, edge_case_texts: list[str]) -> dict[str, str]:
        version = self.pick(self.history)
        edge_cases_by_type = {
            datetime: EDGE_CASE_TIMESTAMP_STRINGS,
            Decimal: EDGE_CASE_AMOUNT_STRINGS,
        }
        return {
            column: (
                self.pick(edge_cases_by_type.get(type(value), edge_case_texts))
                if self._chance(0.06)
                else format_source_value(value)
            )
            for column, value in version.items()
        }

    def _fields(self, edge_case_texts: list[str]) -> list[str]:
        return [*self._texts(edge_case_texts).values(), "", "extra"][
            : self.pick([13] * 12 + [1, 5, 12, 14, 15])
        ]

    def _record(self) -> str | None:
        if self._chance(0.05):
            return self.pick([None, "", " ", ",,,", ",".join(TRADE_COLUMNS)])
        return ",".join(self._fields(EDGE_CASE_TEXTS + CONTROL_CHAR_TEXTS))

    def _json(self) -> str | bytes | None:
        if self._chance(0.1):
            return self.pick([None, b'{"transaction_id":"\xff"}', *MALFORMED_JSON])
        json_fields = [
            f'"{column}": {text if self._is_number(column, text) else json.dumps(text or self.pick(["", None]))}'
            for column, text in self._texts(
                EDGE_CASE_TEXTS + CONTROL_CHAR_TEXTS
            ).items()
        ]
        json_fields += [
            '"TRADE_TYPE": "other"',
            '"origin": {"trade_value": 1, "tags": [true]}',
        ]
        return " {" + ", ".join(self.random.sample(json_fields, 14)) + "}\n"

    def _is_number(self, column: str, text: str) -> bool:
        is_amount = column in ("trade_volume", "trade_value", "price_per_unit")
        return (
            is_amount
            and bool(re.fullmatch(r"-?(0|[1-9][0-9]*)(\.[0-9]+)?", text))
            and self._chance(0.7)
        )

    def _samples(self):
        interval_seconds = [15] * 40 + [30] * 15 + [60] * 4 + [60.000001]
        for topic, partition in [
            ("transactionlog", 0),
            ("transactionlog", 1),
            ("providerlog", 0),
        ]:
            interval_rng = random.Random(partition)
            sample_ts = DAYS[-1]
            for i in range(700):
                sample_ts += timedelta(
                    seconds=(
                        9000 if i % 250 == 0 else interval_rng.choice(interval_seconds)
                    )
                )
                if not self._chance(0.01):
                    yield {
                        "topic": topic,
                        "partition_id": partition,
                        "sample_ts": sample_ts,
                    }
