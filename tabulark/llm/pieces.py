"""Tokenise documents and split them into pieces that each fit into one training sequence."""

import json
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tabulark.llm.batches import (
    apply_in_slices,
    flatten_lists,
    lengths_to_offsets,
    parent_indices,
    places,
    to_binary,
    to_list,
    to_struct,
)
from tabulark.llm.chunks import SLICE_BYTES, tokenize_by_chunks
from tabulark.llm.text import or_empty
from tabulark.runtime import MAX_BROADCAST_BYTES, repartition_if_needed


def split_into_pieces(
    docs: DataFrame,
    tokenizer_path: str | Path,
    capacity: int,
    end_id: int,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return one row per piece: the document id, zero-based `piece`, `start`, `length` and `ids` (little-endian uint32).

    Each text is encoded in full using the `tokenizers` file at `tokenizer_path`, and `end_id` is appended. A document
    is split only if it exceeds `capacity`, in which case its first piece holds the remainder. Null text is treated as
    empty and yields only `end_id`. Special-token strings are encoded as plain text to prevent special-token injection.
    Null ids and duplicate rows are preserved, and other columns are ignored.
    """
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
    if len(tokenizer_json) > MAX_BROADCAST_BYTES:
        raise ValueError(f"{tokenizer_path} is too large to send to every executor")
    broadcast_state = docs.sparkSession.sparkContext.broadcast(
        {"definition": tokenizer_json}
    )
    use_chunks = _uses_default_pretokenizer(json.loads(tokenizer_json))

    def tokenize_and_split(texts: pa.Array) -> pa.Array:
        ids, offsets = _tokenize(texts, broadcast_state.value, use_chunks)
        return _build_pieces(
            np.insert(ids, offsets[1:], end_id), np.diff(offsets) + 1, capacity
        )

    texts = repartition_if_needed(docs.select(id_column, text_column))
    piece_type = "array<struct<piece: int, start: bigint, length: bigint, ids: binary>>"
    tokenized = texts.select(
        id_column,
        apply_in_slices(
            tokenize_and_split, piece_type, or_empty(text_column), SLICE_BYTES
        ).alias("pieces"),
    )
    return tokenized.select(id_column, F.inline("pieces"))


def _uses_default_pretokenizer(config: dict) -> bool:
    """Return True if pre-tokenisation depends only on the default ByteLevel split pattern."""
    defaults = {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}
    only_special = all(token["special"] for token in config["added_tokens"])
    pre_tokenizer = config["pre_tokenizer"] or {}
    return (
        defaults.items() <= pre_tokenizer.items()
        and only_special
        and not config["normalizer"]
    )


def _tokenize(
    texts: pa.Array, state: dict, use_chunks: bool
) -> tuple[np.ndarray, np.ndarray]:
    """Return token ids and offsets. `state` is the worker's copy of the broadcast dict and persists across tasks."""
    if "tokenizer" not in state:
        state["tokenizer"] = tokenizer = Tokenizer.from_str(state["definition"])
        tokenizer.encode_special_tokens = True
        tokenizer.no_truncation()
        tokenizer.no_padding()
    encode = state["tokenizer"].encode

    def tokenize(chunks: list[str]) -> pa.ListArray:
        encoded = encode(chunks, is_pretokenized=True, add_special_tokens=False)
        counts = np.bincount(encoded.word_ids, minlength=len(chunks))
        return to_list(np.array(encoded.ids, np.int32), lengths_to_offsets(counts))

    if use_chunks:
        return tokenize_by_chunks(texts, tokenize, state)
    ids = [encode(text, add_special_tokens=False).ids for text in texts.to_pylist()]
    return flatten_lists(pa.array(ids, pa.list_(pa.int32())))


def _build_pieces(
    ids: np.ndarray, doc_lengths: np.ndarray, capacity: int
) -> pa.ListArray:
    offsets = lengths_to_offsets(-(-doc_lengths // capacity))
    piece_index = places(offsets)
    stop = ((doc_lengths - 1) % capacity + 1)[
        parent_indices(offsets)
    ] + piece_index * capacity
    start = np.maximum(stop - capacity, 0)
    packed = to_binary(ids.astype("<u4"), lengths_to_offsets(stop - start))
    return to_list(
        to_struct(
            piece=piece_index.astype(np.int32),
            start=start,
            length=stop - start,
            ids=packed,
        ),
        offsets,
    )
