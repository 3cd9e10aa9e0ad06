import zlib
from collections import Counter
from pathlib import Path

import pandas as pd
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from tabulark.functions.splits import uniform_draw
from tabulark.llm.queries import document_shards
from tabulark.llm.sharding import assign_shards, write_shards
from tests.llm.support import documents, records
from tests.support import frame, rows

SCHEMA = "doc_id bigint, source string"


def assert_balanced(assignment: pd.DataFrame, n_shards: int, tolerance: float) -> None:
    counts = assignment.shard.value_counts().reindex(range(n_shards), fill_value=0)
    assert counts.sum() == len(assignment) and counts.max() - counts.min() <= 1
    assert all(
        sorted(slots) == list(range(len(slots)))
        for _, slots in assignment.groupby("shard").slot
    )
    source_counts = pd.crosstab(assignment.shard, assignment.source.fillna("none"))
    assert (
        source_counts - source_counts.sum() / n_shards
    ).abs().max().max() <= tolerance


def test_job_assigns_every_document_to_a_shard(spark, data_dir):
    docs = pd.DataFrame(records(data_dir, "documents")).sort_values(
        "doc_id", ignore_index=True
    )
    assignment = frame(document_shards(spark, data_dir), "doc_id")
    contents = [(text or "").encode() for text in docs.text]
    assert list(assignment.doc_id) == list(docs.doc_id)
    assert list(zip(assignment["size"], assignment.text_crc32)) == [
        (len(text) + 8, zlib.crc32(text)) for text in contents
    ]
    assert set(assignment.law) == {"rows"} and assignment.grown_shard.isna().all()
    assert_balanced(assignment.assign(source=docs.source), 24, 1.5)


def test_skewed_sources_are_distributed_evenly(spark):
    source = "CASE WHEN id % 3 = 0 THEN 'hot' WHEN id < 600 THEN string(id) WHEN id % 5 > 0 THEN 'big' END AS source"
    docs = spark.range(20_000).selectExpr("id AS doc_id", source)
    assignment = frame(assign_shards(docs, 7, carry={"source": F.col("source")}))
    assert_balanced(assignment, 7, 12)
    assert (
        assignment[assignment.source.str.isdigit().eq(True)].shard.value_counts().max()
        < 90
    )
    assert 0.3 < (assignment[assignment.slot < 100].source == "hot").mean() < 0.37


def test_shards_are_contiguous_ranges_of_interleaved_sources(spark):
    docs = documents(
        spark, [(n, "abbccc"[n % 6] * (n > 0)) for n in range(500)], SCHEMA
    )
    draws = rows(
        docs.select(
            uniform_draw("doc_id"),
            uniform_draw(F.expr("'=' || source")),
            "source",
            "doc_id",
        )
    )
    sizes = Counter(source for *_, source, _ in draws)
    ranks = Counter()
    sort_keys = []
    for _, offset, source, doc_id in draws:
        sort_keys.append(((ranks[source] + offset) / sizes[source], doc_id))
        ranks[source] += 1
    shards = [position * 7 // 500 for position in range(500)]
    expected = [
        (key, shards[i], i - shards.index(shards[i]))
        for i, (_, key) in enumerate(sorted(sort_keys))
    ]
    assert rows(assign_shards(docs, 7)) == sorted(expected)


def test_long_text_reports_full_size_but_counts_as_one_row(spark, tmp_path):
    table = [
        (0, "é" * 3_000_000, None),
        (1, "short", None),
        (2, None, None),
        (3, "", None),
    ]
    documents(spark, table, "doc_id bigint, text string, source string").write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    assignment = frame(document_shards(spark, str(tmp_path), n_shards=2), "doc_id")
    assert (list(assignment["size"]), sorted(assignment.shard)) == (
        [6_000_008, 13, 8, 8],
        [0, 0, 1, 1],
    )


def test_order_depends_on_seed_not_partitioning(spark):
    docs = documents(spark, [(n, str(n % 3)) for n in range(100)], SCHEMA)
    baseline = rows(assign_shards(docs, 4))
    assert (
        rows(assign_shards(docs.repartition(5), 4))
        == baseline
        != rows(assign_shards(docs, 4, seed=1))
    )


def test_duplicate_and_null_rows_get_unique_slots_and_are_written_in_order(spark, out):
    docs = documents(
        spark,
        [(1, "a"), (1, "a"), (None, "a"), (2, None), (3, ""), (4, "b"), (5, "b")],
        SCHEMA,
    )
    assignment = assign_shards(docs, 3)
    assert rows(assignment, "shard", "slot") == [
        (0, 0),
        (0, 1),
        (0, 2),
        (1, 0),
        (1, 1),
        (2, 0),
        (2, 1),
    ]
    assert [slot for (slot,) in rows(assign_shards(docs, 24), "slot")] == [0] * 7
    write_shards(docs, assignment, out)
    files = sorted(Path(out).glob("shard=*/*.parquet"))
    written_ids = [
        doc_id for path in files for doc_id in pq.read_table(path)["doc_id"].to_pylist()
    ]
    assert written_ids == [
        doc_id for *_, doc_id in rows(assignment, "shard", "slot", "doc_id")
    ]
