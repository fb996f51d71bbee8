"""Small corpora for tests. All texts are synthetic."""

import random
from collections.abc import Iterable

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapworks.llm.corpus import TABLES
from lapworks.sources.inputs import input_path
from tests.builders import frame
from tests.plans import explain_plan

_SYLLABLES = [
    "ka",
    "lo",
    "mi",
    "ren",
    "tu",
    "sé",
    "bor",
    "ña",
    "pi",
    "dal",
    "ge",
    "vo",
    "ßa",
    "ul",
]


def generate_text(num_words: int, seed: int) -> str:
    """Generate a text of `num_words` nonsense words, deterministic for a given seed."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3))) for _ in range(num_words)
    )


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "x",
    "One two",
    "a a a a a a a a a",
    "\0 nul \0 bytes \0 inside",
    "NO\N{NO-BREAK SPACE}break É\N{KELVIN SIGN}İ ΟΔΟΣ e\N{COMBINING ACUTE ACCENT} \x1c\x85 end",
    "🏁🏎 レーシング 🏁 " * 5,
    "z" * 30_000,
    generate_text(60_000, seed=0),
]


def documents(spark: SparkSession, rows: Iterable[str | None | dict]) -> DataFrame:
    """Build a `documents` table from texts or full rows. Ids default to the 1-based row number."""
    records = [row if isinstance(row, dict) else {"text": row} for row in rows]
    return frame(spark, TABLES["documents"], records)


def with_clashing_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add non-comparable map columns with the given names, plus one with a dot in its name."""
    return df.withColumns(
        {name: F.expr("map('kept', 1)") for name in (*names, "odd.name")}
    )


def stored(data_dir: str, table_name: str) -> list[dict]:
    """Read the rows of a table in the realistic dataset."""
    return pq.read_table(input_path(data_dir, table_name)).to_pylist()


def collect_as_dicts(df: DataFrame) -> list[dict]:
    """Collect the DataFrame's rows as dictionaries."""
    return df.toArrow().to_pylist()


def uses_python_worker(df: DataFrame) -> bool:
    """Return whether any operator in the query plan runs in a Python worker."""
    return any(name in explain_plan(df) for name in ("Python", "Pandas", "InArrow"))
