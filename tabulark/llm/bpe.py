"""Byte-level BPE encoding and decoding from a ranks file, with a bitmap priority queue for very long pre-tokens."""

import base64
from collections.abc import Mapping
from heapq import heappop, heappush
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
from pyspark import Broadcast
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from tabulark.llm.batches import (
    apply_in_slices,
    flatten_bytes,
    flatten_lists,
    to_binary,
    to_list,
    to_struct,
)
from tabulark.llm.chunks import SLICE_BYTES, SPLIT_PATTERN, tokenize_by_chunks
from tabulark.llm.text import or_empty

MAX_RANKS = 64**3


class RankQueue:
    """Bucket queue of positions by merge rank. Three levels of 64-bit bitmaps find the lowest rank in three steps."""

    def __init__(self):
        self.top = 0
        self.middle = [0] * 64
        self.bottom = [0] * 64**2
        self.buckets: dict[int, list[int]] = {}

    def push(self, rank: int, position: int) -> None:
        if rank in self.buckets:
            heappush(self.buckets[rank], position)
            return
        self.buckets[rank] = [position]
        self.bottom[rank >> 6] |= 1 << (rank & 63)
        self.middle[rank >> 12] |= 1 << (rank >> 6 & 63)
        self.top |= 1 << (rank >> 12)

    def pop(self) -> tuple[int, int]:
        """Pop the (rank, position) with the lowest rank, leftmost first. `word & -word` isolates the lowest set bit."""
        middle_index = (self.top & -self.top).bit_length() - 1
        middle_word = self.middle[middle_index]
        bottom_index = middle_index << 6 | (middle_word & -middle_word).bit_length() - 1
        bottom_word = self.bottom[bottom_index]
        rank = bottom_index << 6 | (bottom_word & -bottom_word).bit_length() - 1
        position = heappop(self.buckets[rank])
        if not self.buckets[rank]:
            del self.buckets[rank]
            self.bottom[bottom_index] = bottom_word & (bottom_word - 1)
            if not self.bottom[bottom_index]:
                self.middle[middle_index] = middle_word & (middle_word - 1)
                if not self.middle[middle_index]:
                    self.top &= self.top - 1
        return rank, position


def merge_pairs(
    piece: bytes, ranks: Mapping[bytes, int], queue: RankQueue
) -> list[int]:
    """Encode one pre-token by merging adjacent pairs, lowest rank then leftmost first. `queue` starts and ends empty.

    Tokens are stored as a doubly linked list of start positions. Queue entries invalidated by a merge are deleted
    lazily: they stay in the queue and are skipped when popped.
    """
    if piece in ranks:
        return [ranks[piece]]
    end = len(piece)
    next_pos = list(range(1, end + 2))
    prev_pos = list(range(-1, end))
    pair_ranks: list[int | None] = [None] * end

    def enqueue_pair(left: int) -> None:
        right = next_pos[left]
        pair_ranks[left] = rank = (
            ranks.get(piece[left : next_pos[right]]) if right < end else None
        )
        if rank is not None:
            queue.push(rank, left)

    for start in range(end - 1):
        enqueue_pair(start)
    while queue.top:
        min_rank, start = queue.pop()
        if pair_ranks[start] != min_rank:
            continue
        right_start = next_pos[start]
        pair_ranks[right_start] = None
        next_pos[start] = next_pos[right_start]
        prev_pos[next_pos[start]] = start
        enqueue_pair(start)
        if start:
            enqueue_pair(prev_pos[start])
    ids, start = [], 0
    while start < end:
        ids.append(ranks[piece[start : next_pos[start]]])
        start = next_pos[start]
    return ids


def read_ranks(path: str | Path) -> dict[bytes, int]:
    """Read a `.tiktoken` file, which has one base64-encoded token and its rank per line."""
    lines = filter(None, Path(path).read_bytes().splitlines())
    ranks = {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }
    if any(bytes([byte]) not in ranks for byte in range(256)):
        raise ValueError(f"{path} lacks a rank for some single byte")
    if max(ranks.values()) >= MAX_RANKS:
        raise ValueError(f"{path} has more than {MAX_RANKS:,} ranks")
    return ranks


class BytePairCodec:
    """Column functions that convert between text and token ids, without special tokens. No shuffle is required.

    Rows are processed independently, so duplicates, extra columns and empty tables need no special handling. Null texts
    and lists count as empty. The vocabulary (up to `MAX_RANKS` tokens) is broadcast, so executors don't need the file.
    """

    def __init__(self, spark: SparkSession, ranks_path: str | Path):
        self._shared = spark.sparkContext.broadcast({"ranks": read_ranks(ranks_path)})

    def encode(self, text: Column | str) -> Column:
        """Encode the full text as an array of token ids."""
        vocab = self._shared
        return apply_in_slices(
            lambda texts: to_list(*_encode(texts, vocab)),
            "array<int>",
            or_empty(text),
            SLICE_BYTES,
        )

    def decode(self, ids: Column | str) -> Column:
        """The bytes that an array of ids stands for. An id that is null or not in the vocabulary is an error."""
        vocab = self._shared
        id_lists = F.coalesce(ids, F.array().cast("array<int>"))
        return apply_in_slices(
            lambda batch: _decode(*flatten_lists(batch), vocab), "binary", id_lists
        )

    def round_trip(self, text: Column | str) -> Column:
        """Encode and decode in one pass, returning a struct of `ids` (packed little-endian uint32) and `decoded` bytes."""
        vocab = self._shared

        def encode_and_decode(texts: pa.Array) -> pa.Array:
            ids, offsets = _encode(texts, vocab)
            return to_struct(
                ids=to_binary(ids.astype("<u4"), offsets),
                decoded=_decode(ids, offsets, vocab),
            )

        return apply_in_slices(
            encode_and_decode, "ids binary, decoded binary", or_empty(text), SLICE_BYTES
        )


def _encode(texts: pa.Array, vocab: Broadcast) -> tuple[np.ndarray, np.ndarray]:
    """Return flat token ids and offsets. A worker's broadcast dict persists across tasks, so it doubles as a cache."""
    ranks = vocab.value["ranks"]
    queue = RankQueue()
    split = regex.compile(SPLIT_PATTERN).findall

    def tokenize(chunks: list[str]) -> pa.ListArray:
        ids = [
            [
                id_
                for piece in split(chunk)
                for id_ in merge_pairs(piece.encode(), ranks, queue)
            ]
            for chunk in chunks
        ]
        return pa.array(ids, pa.list_(pa.int32()))

    return tokenize_by_chunks(texts, tokenize, vocab.value)


def _decode(ids: np.ndarray, offsets: np.ndarray, vocab: Broadcast) -> pa.Array:
    cache = vocab.value
    if "tokens" not in cache:
        id_to_token = {rank: token for token, rank in cache["ranks"].items()}
        cache["tokens"] = pa.array(
            [id_to_token.get(rank) for rank in range(max(id_to_token) + 1)], pa.binary()
        )
    in_range = ((ids >= 0) & (ids < len(cache["tokens"]))).all()
    if not in_range or (tokens := cache["tokens"].take(ids)).null_count:
        raise ValueError("an id is not in the vocabulary")
    data, token_offsets = flatten_bytes(tokens)
    return to_binary(data, token_offsets[offsets])
