"""Helpers for building and checking small synthetic corpora."""

import re
from collections.abc import Iterable, Mapping
from pathlib import Path
from random import Random

import duckdb
from pyspark.sql import DataFrame, Row, SparkSession

from shoptide.llm.tables import SCHEMAS
from tests.support import assert_rows

SYLLABLES = "ka lo mi ren tu sa vé dor ni pa gu besch ñe ol wi zu".split()

# Texts with no words, unusual whitespace, and non-ASCII or non-BMP characters.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "one",
    "a b c\x0bd\x0ce\x1ff\x85g",
    "😀 İß\x00 ﬁ \\ \"'",
]


def split_words(text: str | None) -> list[str]:
    """Split text on ASCII whitespace, the reference definition of a word."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(rng: Random, num_words: int) -> str:
    """Generate ``num_words`` random words from a vocabulary of about 4,000."""
    return " ".join(
        "".join(rng.choices(SYLLABLES, k=rng.randint(2, 3))) for _ in range(num_words)
    )


def documents(
    spark: SparkSession, texts: Iterable[str | None] | Mapping[int, str | None]
) -> DataFrame:
    """Create a documents DataFrame, using the mapping keys as IDs or numbering the texts from 0."""
    rows = texts.items() if isinstance(texts, Mapping) else enumerate(texts)
    return spark.createDataFrame(list(rows), "doc_id LONG, text STRING").coalesce(3)


def collect_by_doc_id(df: DataFrame) -> dict[int, Row]:
    """Collect rows into a dict keyed by ``doc_id``, asserting that the key is unique."""
    rows = df.collect()
    assert len(rows) == len({row.doc_id for row in rows})
    return {row.doc_id: row for row in rows}


def assert_matches_sql(result: DataFrame, data_dir: str, sql: str) -> None:
    """Assert that columns and rows match DuckDB's output for ``sql`` over the corpus tables in ``data_dir``."""
    conn = duckdb.connect()
    for table in SCHEMAS:
        conn.read_parquet(str(Path(data_dir, f"{table}.parquet"))).create_view(table)
    expected = conn.sql(sql)
    assert result.columns == expected.columns
    assert_rows(result, expected.fetchall())
