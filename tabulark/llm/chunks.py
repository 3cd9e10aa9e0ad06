"""Cached tokenization that processes each distinct chunk of text once.

The standard byte-level split pattern has no lookbehind and never matches across the start of whitespace or an
alphanumeric-to-punctuation boundary. Splitting at these boundaries therefore yields chunks that tokenize the same in
isolation as in context. A small set of chunks recurs very often in a corpus, so their token ids are worth caching.
"""

import string
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tabulark.llm.batches import flatten_bytes, flatten_lists, to_binary

# Pre-tokenization pattern used by common byte-level BPE vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Second-to-last UTF-8 byte of each non-ASCII whitespace character.
WIDE_SPACE_BYTES = (0x80, 0x81, 0x9A, 0xC2)

MAX_MEMO_BYTES = 40 << 20
CHUNKS_PER_BATCH = 512
SLICE_BYTES = 4 << 20

_SPACE, _ALPHANUMERIC, _PUNCTUATION, _OTHER = range(4)
_BYTE_CLASSES = np.full(256, _OTHER, np.uint8)
_BYTE_CLASSES[list(string.whitespace.encode())] = _SPACE
_BYTE_CLASSES[list((string.ascii_letters + string.digits).encode())] = _ALPHANUMERIC
_BYTE_CLASSES[list(string.punctuation.encode())] = _PUNCTUATION


def tokenize_by_chunks(
    texts: pa.Array, tokenize: Callable[[list[str]], pa.ListArray], cache: dict
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated token ids and per-text offsets, calling `tokenize` only on chunks missing from `cache`.

    Pass an empty dict as the initial `cache`. It is cleared whenever it exceeds `MAX_MEMO_BYTES`.
    """
    data, offsets = flatten_bytes(texts)
    boundaries = _cuts(data, offsets)
    cached_chunks, cached_ids = cache.pop(
        "chunks", (pa.array([], pa.binary()), pa.array([], pa.list_(pa.int32())))
    )
    encoded = to_binary(data, boundaries).dictionary_encode()
    # Build the hash table on the input's distinct chunks, since they are far fewer than the cached chunks.
    codes = pc.index_in(cached_chunks, encoded.dictionary).fill_null(-1).to_numpy()
    cache_indices = np.full(len(encoded.dictionary), -1)
    cache_indices[codes[codes >= 0]] = np.flatnonzero(codes >= 0)
    new_chunks = encoded.dictionary.filter(cache_indices < 0)
    cache_indices[cache_indices < 0] = len(cached_chunks) + np.arange(len(new_chunks))

    batches = (
        new_chunks[i : i + CHUNKS_PER_BATCH].to_pylist()
        for i in range(0, len(new_chunks), CHUNKS_PER_BATCH)
    )
    new_ids = [
        tokenize([chunk.decode(errors="replace") for chunk in batch])
        for batch in batches
    ]
    cached_chunks = pa.concat_arrays([cached_chunks, new_chunks])
    cached_ids = pa.concat_arrays([cached_ids, *new_ids])
    if cached_chunks.nbytes + cached_ids.nbytes <= MAX_MEMO_BYTES:
        cache["chunks"] = cached_chunks, cached_ids
    token_ids, chunk_offsets = flatten_lists(
        cached_ids.take(cache_indices).take(encoded.indices)
    )
    return token_ids, chunk_offsets[np.searchsorted(boundaries, offsets)]


def _cuts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    byte_classes = np.frombuffer(
        data.tobytes().translate(_BYTE_CLASSES.tobytes()), np.uint8
    )
    left, right = byte_classes[:-1], byte_classes[1:]
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = (left != _SPACE) & (right == _SPACE) | (
        left == _ALPHANUMERIC
    ) & (right == _PUNCTUATION)
    for byte in WIDE_SPACE_BYTES:
        is_boundary[2:] &= data[:-1] != byte
    is_boundary[offsets] = True
    return np.flatnonzero(is_boundary)
