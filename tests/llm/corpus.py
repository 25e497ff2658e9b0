"""Helpers for building small test corpora. All words, texts, insults and addresses are synthetic."""

import random
import re

import duckdb
import pyarrow.parquet as pq

from tests.compare import assert_rows
from tremorlake.duckdb_sql import get_query_sql
from tremorlake.llm.words import WORD_PATTERN
from tremorlake.operators.small_tables import create_local_df

# Covers texts with no words, assorted whitespace and non-ASCII characters.
EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\r\n\x0b\x0c",
    "42 ?!",
    "One",
    "ÄÖ  İİ\u00a0地震 🌋\nnul\x00byte",
)


def generate_text(
    n_words: int, seed: int, syllables: str = "ba ko mi tu re sa lo ne"
) -> str:
    """Generate a text of random words, each with two to four syllables."""
    rng = random.Random(seed)
    parts = syllables.split()
    return " ".join(
        "".join(rng.choices(parts, k=rng.randint(2, 4))) for _ in range(n_words)
    )


def tokenize_text(text: str | None, lower: bool = False) -> list[str]:
    content = (text or "").encode()
    return re.findall(WORD_PATTERN, (content.lower() if lower else content).decode())


def replace_words(text: str, *positions: int) -> str:
    """Replace the words at the given positions with `edit<position>` placeholders."""
    return " ".join(
        f"edit{n}" if n in positions else word for n, word in enumerate(text.split())
    )


def documents(spark, texts, ids=None):
    """Create a multi-partition DataFrame of `doc_id` and `text`. IDs start at 0 by default."""
    rows = zip(range(len(texts)) if ids is None else ids, texts, strict=True)
    return create_local_df(spark, rows, "doc_id bigint, text string").repartition(3)


def with_conflicting_columns(df, *names: str):
    """Add the named columns, a column with a dotted name and a map column that Spark can't hash."""
    extra_columns = [f"'mine' AS {name}" for name in names]
    return df.selectExpr(
        "*", *extra_columns, "'dotted' AS `a.b`", "map('k', 1) AS tags"
    )


def read_table_rows(table, data_dir) -> list[dict]:
    return pq.read_table(table.path(data_dir)).to_pylist()


def assert_query_matches_sql(spark, query, table, data_dir) -> None:
    with duckdb.connect() as connection:
        connection.register(table.name, pq.read_table(table.path(data_dir)))
        cursor = connection.execute(get_query_sql(query))
        columns = [column[0] for column in cursor.description]
        expected = cursor.fetchall()
    result = query(spark, data_dir)
    assert sorted(result.columns) == sorted(columns)
    assert_rows(result.select(columns), expected)
