from collections import Counter

import pytest

from tabulark.llm.exact_dedup import drop_exact_duplicates
from tabulark.llm.storage import materialize
from tabulark.llm.warc import read_records, write_archives
from tabulark.llm.wide_joins import split_by_bloom_filter, wide_join
from tabulark.runtime import MAX_BROADCAST_ROWS, create_local_df
from tests.llm.support import documents, pages
from tests.support import rows

# The non-key column names deliberately collide with the join's internal helper names.
WIDE_SCHEMA = "id bigint, bits string, block int, wide int"
ROWS = [
    (key, f"text {key}", 1, None)
    for key in [*range(300), None, None, *[7] * 150, *[8] * 150]
]
NOTES = {key: f"note {key}" for key in [*range(0, 400, 7), None]}


@pytest.mark.parametrize("max_broadcast_rows", [MAX_BROADCAST_ROWS, 0])
def test_joins_match_reference(spark, max_broadcast_rows):
    wide = create_local_df(spark, ROWS, WIDE_SCHEMA)
    narrow = create_local_df(spark, NOTES.items(), "id bigint, note string")
    expected_by_join_type = {
        "semi": [row for row in ROWS if row[0] in NOTES],
        "anti": [row for row in ROWS if row[0] not in NOTES],
        "left": [(*row, NOTES.get(row[0])) for row in ROWS],
    }
    for how, expected in expected_by_join_type.items():
        actual = wide_join(wide, narrow, "id", how, max_broadcast_rows)
        assert actual.columns == wide.columns + ["note"] * (how == "left")
        assert Counter(map(tuple, actual.collect())) == Counter(expected)


def test_anti_join_handles_empty_inputs(spark):
    assert wide_join(spark.range(5), spark.range(0), "id", "anti", 0).count() == 5
    assert wide_join(spark.range(0), spark.range(5), "id", "anti", 0).count() == 0


def test_bloom_filter_has_low_false_positive_rate(spark):
    candidates, unmatched = split_by_bloom_filter(
        spark.range(100_000), spark.range(4096), "id", n_blocks=4
    )
    assert candidates.where("id < 4096").count() == 4096
    assert 100_000 - candidates.count() == unmatched.count() > 0.96 * (100_000 - 4096)


def test_saturated_bloom_filter_has_no_false_negatives(spark):
    assert split_by_bloom_filter(
        spark.range(60_000), spark.range(60_000), "id", n_blocks=1
    )[1].isEmpty()


def test_bloom_filter_is_applied_before_shuffle(spark, settings, capsys):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    wide_join(spark.range(1000), spark.range(10), "id", "semi", 0).explain()
    plan = capsys.readouterr().out
    plan_nodes = [
        "SortMergeJoin",
        "Exchange hashpartitioning",
        "BroadcastHashJoin",
        "Range (0, 1000",
    ]
    assert sorted(plan_nodes, key=plan.index) == plan_nodes


def test_operators_work_when_narrow_side_cannot_be_broadcast(
    spark, out, settings, monkeypatch
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr("tabulark.llm.wide_joins.MAX_BROADCAST_BYTES", 0)
    texts = [(n, f"text {min(n, 20)}") for n in range(30)]
    deduplicated = drop_exact_duplicates(
        materialize(documents(spark, [*texts, texts[3]]), "documents")
    )
    assert rows(deduplicated, "doc_id", "text") == texts[:21]

    captures = write_archives(
        materialize(
            pages(spark, [(n, f"http://{n}/", text) for n, text in texts]), "pages"
        ),
        out,
    )
    expected = [
        (n, text.encode(), None) if n <= 20 else (n, None, "http://20/")
        for n, text in texts
    ]
    assert (
        rows(read_records(captures, out), "page_id", "payload", "refers_to_url")
        == expected
    )
