import hashlib

import pytest
from pyspark.sql import functions as F

from tabulark.llm import sql
from tabulark.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates
from tabulark.llm.queries import exact_duplicate_groups
from tests.llm.support import documents
from tests.support import assert_matches_sql, rows

LONG_TEXT = "x" * 300_000
ROWS = [
    (1, "Ab"),
    (2, "aB"),
    (3, "Äb"),
    (4, "äb"),
    (5, None),
    (6, ""),
    (7, LONG_TEXT + "a"),
    (8, LONG_TEXT + "b"),
    (9, "ÄB"),
]


def test_job_matches_reference_sql(spark, data_dir):
    assert_matches_sql(
        exact_duplicate_groups(spark, data_dir), sql.EXACT_DUPLICATE_GROUPS, data_dir
    )


def test_case_folding_is_ascii_only_and_null_equals_empty_string(spark):
    result_df = find_exact_duplicates(
        documents(spark, ROWS), "largest", ignore_case=True
    )
    assert [row[1:] for row in rows(result_df, "doc_id", "keep_id", "group_size")] == [
        (2, 2),
        (2, 2),
        (9, 2),
        (4, 1),
        (6, 2),
        (6, 2),
        (7, 1),
        (8, 1),
        (9, 2),
    ]
    assert (
        dict(rows(result_df, "doc_id", "text_sha256"))[9]
        == hashlib.sha256("Äb".encode()).hexdigest()
    )


def test_hash_collisions_do_not_merge_different_texts(spark):
    docs_df = documents(
        spark,
        [*ROWS, (10, "Ab"), (None, "äb"), (11, "alone"), (11, "alone"), (1, "its own")],
    )
    assert rows(find_exact_duplicates(docs_df, content_hash=F.length)) == rows(
        find_exact_duplicates(docs_df)
    )


def test_keeps_one_row_per_text_with_duplicate_rows_and_null_ids(spark):
    docs_df = documents(
        spark,
        [(1, "a"), (1, "a"), (2, "a"), (None, "b"), (None, "b"), (3, None), (4, "")],
    )
    deduplicated_df = drop_exact_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert rows(deduplicated_df, "doc_id", "text") == [(None, "b"), (1, "a"), (3, None)]


def test_deduplicates_skewed_input(spark):
    docs_df = spark.range(30_000).selectExpr(
        "id AS doc_id", "if(id % 3 = 1, 'hot', string(id)) AS text"
    )
    deduplicated_df = find_exact_duplicates(docs_df).where("kept")
    assert rows(
        deduplicated_df.groupBy("group_size").agg(F.count("*"), F.min("doc_id"))
    ) == [(1, 20_000, 0), (10_000, 1, 1)]


def test_rejects_unknown_keep_strategy(spark):
    with pytest.raises(ValueError, match="keep must be"):
        find_exact_duplicates(documents(spark, ROWS), "first")
