"""Shared data and helpers for the corpus operator tests. All texts are synthetic."""

from random import Random

import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabulark.runtime import create_local_df

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "One  Two",
    "ÄÖ İ Straße ΣΑΣ",
    "äö İ straße ΣΑΣ",
    "it's   we'll 12.5%\u00a0 \u2003 x\u3000\ny \x85 \x1c z\n\n",
    "\x00 nul \U0001f600\U0001f600 漢字かな <|endoftext|>",
    "#$%&*|<> 123 ...",
    "same line\n \nsame line\nsame line \n \nsame line",
    "a" * 5000,
    "la " * 3000,
]
# Column names that the operators use internally or in their output.
CONFLICTING_COLUMNS = (
    "id row hash content kept score shard slot length offset count draw group found fingerprint _rank _bucket "
    "turns segment place n_turns cost audit vector cluster distance"
)
TURN_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
EMBEDDING_SCHEMA = "vec_id bigint, embedding array<float>"


def prose(
    seed: int, n_words: int, syllables: str = "ka lo mi ne su ta ri vo be da"
) -> str:
    rng, choices = Random(seed), syllables.split()
    return " ".join(
        "".join(rng.choices(choices, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: F.lit("extra") for name in CONFLICTING_COLUMNS.split()}
    )


def documents(
    spark, rows: list[tuple], schema: str = "doc_id bigint, text string"
) -> DataFrame:
    return with_conflicting_columns(create_local_df(spark, rows, schema))


def pages(spark, rows: list[tuple]) -> DataFrame:
    return documents(spark, rows, "page_id bigint, url string, html string")


def records(data_dir: str, table: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def collect_by_id(df: DataFrame, key: str = "doc_id") -> dict[int, dict]:
    rows = df.toArrow().to_pylist()
    assert len({row[key] for row in rows}) == len(rows)
    return {row[key]: row for row in rows}


def group_sorted_turns(rows: list[tuple]) -> dict[int | None, list[tuple]]:
    """Group (turn, role, text) tuples by conversation, sorted by turn (nulls first), then role and text."""
    conversations: dict[int | None, list[tuple]] = {}
    for conv_id, turn, role, text in rows:
        conversations.setdefault(conv_id, []).append((turn, role or "", text or ""))
    return {
        key: sorted(turns, key=lambda row: (row[0] is not None, row))
        for key, turns in conversations.items()
    }
