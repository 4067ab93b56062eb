"""Small synthetic corpora and helpers for testing the corpus operators."""

from __future__ import annotations

import random
from collections.abc import Iterable

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import frame, collect_rows

# Column names that the operators use internally.
COLLIDING_COLUMNS = """doc row_key hash position words lines n_words kept keep_runs n_lines names inserts
    kind value digest node size class_id row whole piece length spans rank score rule""".split()


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a documents DataFrame from (doc_id, text) tuples."""
    return frame(spark, "doc_id long, text string", rows)


def add_colliding_columns(df: DataFrame) -> DataFrame:
    """Add columns that collide with internal column names, plus one whose name needs quoting."""
    return df.withColumns(
        {name: F.lit("mine") for name in [*COLLIDING_COLUMNS, "a.b c"]}
    )


def check_and_drop_colliding_columns(df: DataFrame) -> pa.Table:
    """Assert that the columns from ``add_colliding_columns`` are unchanged, then drop them."""
    names = [*COLLIDING_COLUMNS, "a.b c"]
    table = df.toArrow()
    assert all(set(table[name].to_pylist()) <= {"mine"} for name in names)
    return table.drop_columns(names)


def generate_text(n_words: int, seed: int) -> str:
    """Generate lines of clean-looking synthetic words. Different seeds share no phrases."""
    rng = random.Random(seed)
    syllables = [consonant + vowel for consonant in "bdklmnrst" for vowel in "aeiou"]
    words = [
        "".join(rng.choices(syllables, k=rng.randint(2, 3))) for _ in range(n_words)
    ]
    return "\n".join(" ".join(words[i : i + 12]) + "." for i in range(0, n_words, 12))


def make_edge_case_rows(long_text_words: int = 60_000) -> list[tuple]:
    """Return null, empty, blank, very long and Unicode texts, null ids, and duplicate ids and rows."""
    return [
        (1, None),
        (2, ""),
        (3, " \t\n\x0b\x0c\r\n"),
        (4, generate_text(long_text_words, 4)),
        (
            5,
            "İSTANBUL ΟΔΟΣ e\u0301 \u0301 a\u00a0b\u2028c 第七 🙂\x00 it's <|endoftext|>1.5",
        ),
        (6, "z" * 5000),
        (7, generate_text(70, 7)),
        (7, generate_text(70, 7)),
        (7, generate_text(80, 8)),
        (None, generate_text(90, 9)),
        (None, None),
        (-(2**63), "one"),
    ]


def read_sample_rows(data_dir: str, table: str, *columns: str) -> list[tuple]:
    """Read columns of a sample table without Spark."""
    return collect_rows(
        pq.read_table(f"{data_dir}/{table}.parquet", columns=list(columns))
    )
