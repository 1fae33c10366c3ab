"""Small synthetic corpora and helpers for the tests."""

import random

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

_SYLLABLES = (
    "ba",
    "ker",
    "lo",
    "min",
    "ra",
    "sto",
    "ten",
    "vi",
    "wal",
    "u",
    "gre",
    "dé",
)
_STOP_WORDS = ("the", "of", "and", "to", "in", "is")


def words(rng: random.Random, count: int) -> list[str]:
    """Generate random pseudo-words mixed with stop words."""
    return [
        (
            rng.choice(_STOP_WORDS)
            if rng.random() < 0.3
            else "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 3)))
        )
        for _ in range(count)
    ]


def generate_prose(rng: random.Random, lines: int = 4, words_per_line: int = 20) -> str:
    """Generate prose-like text with one sentence per line."""
    return "\n".join(
        " ".join(words(rng, words_per_line)).capitalize() + "." for _ in range(lines)
    )


def apply_random_edits(rng: random.Random, original: list[str], num_edits: int) -> str:
    """Return ``original`` as text with random word substitutions, deletions and insertions."""
    edited = list(original)
    for _ in range(num_edits):
        pos = rng.randrange(len(edited))
        edited[pos : pos + rng.choice([0, 1, 1])] = words(rng, rng.choice([0, 1, 1]))
    return " ".join(edited)


def collect_by_doc_id(df: DataFrame, *columns: str) -> list:
    """Collect columns ordered by ``doc_id`` (nulls last), as scalars for one column or tuples for several."""
    rows = sorted(
        df.select("doc_id", *columns).collect(),
        key=lambda row: (row[0] is None, row[0]),
    )
    return [row[1] if len(columns) == 1 else tuple(row)[1:] for row in rows]


def run_corpus_sql(sql: str, data_dir: str) -> pa.Table:
    """Run DuckDB SQL against the corpus tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark", "conversations"):
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return connection.sql(sql).to_arrow_table()


EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n",
    " \t\r\n\v\f ",
    "a",
    "  leading, inner   and trailing  ",
    "Tabs\tand\r\nWindows line ends\r\n\r\nTabs\tand\r\n",
    "ÉCOLE École İstanbul ſtraße KELVIN ΟΔΟΣ é ́",
    "no-break space, next\u0085line, wide　space, separator here\x1cand\x1fhere",
    "日本語のテキストには空白がありません。😀👩‍👩‍👧 𝒳",
    "nul\x00inside \x00 and a replacement � character",
    "▁marker ▁▁ inside▁ a text▁",
    "<s> </s> <unk> <0x0A> <|endoftext|> glued<|startoftext|>on, it's 1234",
    "x" * 3000,
    "again " * 400,
    generate_prose(random.Random(0), lines=600),
]
