import zlib

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tabulark.llm.packing import (
    FILL_RATIO_THRESHOLD,
    assemble_sequences,
    best_fit_decreasing,
    pack,
)
from tabulark.llm.pieces import split_into_pieces
from tabulark.llm.queries import packed_documents
from tabulark.llm.storage import vocabulary_path
from tests.llm.support import EDGE_CASE_TEXTS, documents, records
from tests.support import frame, rows

BYTE_BPE_FILE = "byte_bpe_50k.json"


def reference_pieces(
    docs: list[tuple], capacity: int, vocabulary_file: str = BYTE_BPE_FILE
) -> list[tuple]:
    tokenizer = Tokenizer.from_file(str(vocabulary_path(vocabulary_file)))
    pieces = []
    tokenizer.encode_special_tokens = True
    for doc_id, text in docs:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4"
        )
        bounds = [0, *range(len(ids), 0, -capacity)[::-1]]
        pieces += [
            (doc_id, n, a, b - a, ids[a:b].tobytes())
            for n, (a, b) in enumerate(zip(bounds, bounds[1:]))
        ]
    return sorted(pieces)


def reference_best_fit(sizes, capacity: int) -> list[int]:
    bin_loads = []
    for size in sorted(sizes, reverse=True):
        if candidates := [load for load in bin_loads if load + size <= capacity]:
            bin_loads[bin_loads.index(max(candidates))] += size
        else:
            bin_loads.append(size)
    return sorted(bin_loads)


def count_valid_sequences(placements: pd.DataFrame, capacity: int) -> int:
    ordered = placements.sort_values(["sequence_id", "offset"])
    end_offsets = ordered.groupby("sequence_id").length.cumsum()
    assert (
        ordered.offset + ordered.length == end_offsets
    ).all() and end_offsets.max() <= capacity
    return ordered.sequence_id.nunique()


def make_lengths_df(spark, lengths):
    columns = {
        "doc_id": np.arange(len(lengths)),
        "piece": np.zeros(len(lengths), np.int32),
        "length": lengths,
    }
    return spark.createDataFrame(pa.table(columns))


def test_job_packs_all_pieces_with_near_single_node_efficiency(spark, data_dir):
    expected = reference_pieces(
        [(doc["doc_id"], doc["text"]) for doc in records(data_dir, "documents")], 1024
    )
    placements = frame(packed_documents(spark, data_dir), "doc_id", "piece")
    actual = placements[["doc_id", "piece", "start", "length", "ids_crc32"]].itertuples(
        index=False, name=None
    )
    assert list(actual) == [(*piece[:4], zlib.crc32(piece[4])) for piece in expected]
    assert (
        count_valid_sequences(placements, 1024)
        <= 1.003 * len(reference_best_fit(placements.length, 1024)) + 1
    )


@pytest.mark.parametrize("name", [BYTE_BPE_FILE, "word_bpe_49k.json"])
def test_split_into_pieces_matches_reference_on_edge_cases(spark, name):
    docs = list(
        enumerate([*EDGE_CASE_TEXTS, *(" a" * n for n in (14, 15, 16, 31, 32))])
    )
    assert rows(
        split_into_pieces(documents(spark, docs), vocabulary_path(name), 16, 2)
    ) == reference_pieces(docs, 16, name)


def test_best_fit_matches_reference():
    sizes = np.random.default_rng(0).integers(1, 101, 500)
    bin_loads = np.bincount(best_fit_decreasing(sizes, 100)[0], sizes)
    assert sorted(bin_loads[bin_loads > 0]) == reference_best_fit(sizes, 100)


def test_deep_merge_tree_packs_skewed_lengths_efficiently_and_deterministically(spark):
    lengths = np.where(
        np.arange(3000) % 3, np.random.default_rng(0).integers(1, 101, 3000), 37
    )
    first, second = (
        frame(pack(pieces, 100, group_items=200, fan_in=3), "doc_id")
        for pieces in (
            make_lengths_df(spark, lengths),
            make_lengths_df(spark, lengths).repartition(3),
        )
    )
    assert first.equals(second) and list(first.length) == list(lengths)
    assert count_valid_sequences(first, 100) <= 1.01 * len(
        reference_best_fit(lengths, 100)
    )


@pytest.mark.parametrize(("length", "n_sequences"), [(1, 1), (60, 64)])
def test_underfull_sequences_merge_up_the_tree_or_are_emitted(
    spark, length, n_sequences
):
    placements = frame(
        pack(make_lengths_df(spark, [length] * 64), 100, group_items=8, fan_in=4)
    )
    assert (len(placements), count_valid_sequences(placements, 100)) == (
        64,
        n_sequences,
    )


@pytest.mark.parametrize(("low", "high"), [(300, 460), (480, 700)])
def test_no_mergeable_underfull_sequences_remain(spark, low, high):
    lengths = np.random.default_rng(1).integers(low, high, 2_001)
    placements = frame(
        pack(make_lengths_df(spark, lengths), 1024, group_items=50, fan_in=25)
    )
    bin_loads = np.sort(placements.groupby("sequence_id").length.sum())
    assert (len(placements), count_valid_sequences(placements, 1024)) == (
        len(lengths),
        len(bin_loads),
    )
    assert (
        np.sum(bin_loads < FILL_RATIO_THRESHOLD * 1024) > 500
        and bin_loads[0] + bin_loads[1] > 1024
    )


def test_sequences_preserve_tokens_for_duplicate_and_null_doc_ids(spark):
    docs = documents(
        spark, [(1, "a b c"), (1, "a b c"), (None, "d e f g h i j k l m"), (2, None)]
    )
    pieces = split_into_pieces(docs, vocabulary_path(BYTE_BPE_FILE), 8, 2)
    placements = pack(pieces, 8)
    sequences = dict(rows(assemble_sequences(pieces, placements), "sequence_id", "ids"))
    assert (len(sequences), sum(map(len, sequences.values()))) == (3, 4 * 20)
    for sequence_id, offset, ids in rows(placements, "sequence_id", "offset", "ids"):
        assert sequences[sequence_id][4 * offset :].startswith(ids)


@pytest.mark.parametrize("length", [0, 101, None])
def test_pack_rejects_invalid_lengths(spark, length):
    with pytest.raises(ValueError, match="every length"):
        pack(make_lengths_df(spark, [5, length]), 100)
