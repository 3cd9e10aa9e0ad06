import hashlib
import itertools

import numpy as np
import pyarrow as pa
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from tabulark.llm import chunks
from tabulark.llm.bpe import (
    MAX_RANKS,
    BytePairCodec,
    RankQueue,
    merge_pairs,
    read_ranks,
)
from tabulark.llm.chunks import SPLIT_PATTERN, tokenize_by_chunks
from tabulark.llm.queries import token_round_trips
from tabulark.llm.storage import vocabulary_path
from tabulark.runtime import create_local_df
from tests.llm.support import EDGE_CASE_TEXTS, documents, prose, records
from tests.support import rows

RANKS_FILE = "byte_bpe_multi_50k.tiktoken"
WHITESPACE_LIKE_CHARS = (
    "  \n\t\r\x0b\x1c\x1f\x85\xa0\u1680\u180e\u2003\u2028\u205f\u3000\ufeff"
)
EDGE_CASE_TEXT_STRATEGY = st.text(f"as'tl1.,é漢\U0001f600\u0301{WHITESPACE_LIKE_CHARS}")


def build_tiktoken_encoding(ranks: dict[bytes, int]) -> tiktoken.Encoding:
    return tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.fixture(scope="module")
def ranks() -> dict[bytes, int]:
    return read_ranks(vocabulary_path(RANKS_FILE))


@pytest.fixture(scope="module")
def encode(ranks):
    return build_tiktoken_encoding(ranks).encode_ordinary


def test_job_matches_tiktoken(spark, data_dir, encode):
    def build_expected_row(doc_id: int, text: str) -> tuple:
        ids = np.array(encode(text), "<u4")
        return (
            doc_id,
            len(ids),
            hashlib.sha256(ids).hexdigest(),
            hashlib.sha256(text.encode()).hexdigest(),
        )

    expected = [
        build_expected_row(doc["doc_id"], doc["text"] or "")
        for doc in records(data_dir, "documents")
    ]
    assert rows(token_round_trips(spark, data_dir)) == sorted(expected)


def test_edge_case_texts_and_long_pre_tokens_round_trip(spark, encode):
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        prose(0, 20_000).replace(" ", ""),
        " " * 30_001,
        "=" * 50_000,
    ]
    codec = BytePairCodec(spark, vocabulary_path(RANKS_FILE))
    encoded_df = documents(spark, list(enumerate(texts))).select(
        "doc_id", codec.encode("text").alias("ids")
    )
    expected = [
        (doc_id, encode(text or ""), (text or "").encode())
        for doc_id, text in enumerate(texts)
    ]
    assert rows(encoded_df.withColumn("decoded", codec.decode("ids"))) == expected


def test_decode_returns_empty_bytes_for_null_and_rejects_unknown_ids(spark):
    codec = BytePairCodec(spark, vocabulary_path(RANKS_FILE))
    assert rows(
        create_local_df(spark, [(None,)], "ids array<int>").select(codec.decode("ids"))
    ) == [(b"",)]
    for unknown_id in (-1, 60_000, None):
        with pytest.raises(Exception, match="not in the vocabulary"):
            create_local_df(spark, [([5, unknown_id],)], "ids array<int>").select(
                codec.decode("ids")
            ).collect()


@given(
    st.lists(
        st.tuples(
            st.sampled_from([0, 1, 63, 64, 4095, 4096, MAX_RANKS - 1]),
            st.integers(0, 9),
        )
    )
)
def test_rank_queue_pops_by_rank_then_position(entries):
    queue = RankQueue()
    for entry in entries:
        queue.push(*entry)
    assert [queue.pop() for _ in entries] == sorted(entries) and not queue.top


@settings(deadline=None)
@given(st.randoms(use_true_random=True), st.text("ab", min_size=1, max_size=60))
def test_merges_match_tiktoken_with_shuffled_ranks(rng, text):
    tokens = [
        bytes(letters)
        for length in (2, 3, 4)
        for letters in itertools.product(b"ab", repeat=length)
    ]
    shuffled = {
        token: rank
        for rank, token in enumerate(
            [bytes([n]) for n in range(256)] + rng.sample(tokens, 16)
        )
    }
    assert merge_pairs(text.encode(), shuffled, RankQueue()) == build_tiktoken_encoding(
        shuffled
    ).encode_ordinary(text)


@settings(deadline=None, max_examples=400)
@given(st.lists(EDGE_CASE_TEXT_STRATEGY, min_size=1, max_size=5))
def test_chunked_tokenization_matches_full_text_tokenization(ranks, encode, texts):
    def tokenize(text_chunks: list[str]) -> pa.ListArray:
        pre_tokens = [
            [piece.encode() for piece in regex.findall(SPLIT_PATTERN, chunk)]
            for chunk in text_chunks
        ]
        ids = [
            [n for piece in pieces for n in merge_pairs(piece, ranks, RankQueue())]
            for pieces in pre_tokens
        ]
        return pa.array(ids, pa.list_(pa.int32()))

    cache = {}
    for batch in (texts[:2], texts):
        ids, offsets = tokenize_by_chunks(pa.array(batch), tokenize, cache)
        assert [token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])] == [
            encode(text) for text in batch
        ]


def test_chunk_cache_avoids_retokenizing_and_respects_size_limit(monkeypatch):
    tokenized_chunks, cache = [], {}

    def tokenize(text_chunks: list[str]) -> pa.ListArray:
        tokenized_chunks.extend(text_chunks)
        return pa.array([[len(chunk)] for chunk in text_chunks], pa.list_(pa.int32()))

    monkeypatch.setattr(chunks, "MAX_MEMO_BYTES", 200)
    for text in ("a bb bb", "a bb c", prose(0, 100)):
        tokenize_by_chunks(pa.array([text]), tokenize, cache)
    assert tokenized_chunks[:3] == ["a", " bb", " c"] and not cache
