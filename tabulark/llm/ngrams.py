"""Tokenize a batch of texts into characters and words, and compute repetition counts and hashed n-grams."""

import string
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from tabulark.llm.batches import lengths_to_offsets, parent_indices, places, sums

SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW_WORDS = 8
CHARACTER_ORDERS = 3
WORD_ORDERS = 2
BUCKET_BITS = 18

# Fibonacci hashing multipliers, which mix well: the odd integers nearest to 2^32 and 2^64 over the golden ratio.
_HASH_MULTIPLIERS = {4: np.uint32(0x9E3779B9), 8: np.uint64(0x9E3779B97F4A7C15)}


class ScannedTexts:
    """Non-null texts as flat arrays of code points and word hashes. Words are delimited by ASCII whitespace."""

    def __init__(self, texts: pa.Array):
        self.raw = texts.cast(pa.large_binary()).to_pylist()
        decoded = [text.decode(errors="replace") for text in self.raw]
        self.characters = np.frombuffer("".join(decoded).encode("utf-32-le"), np.uint32)
        self.character_offsets = lengths_to_offsets([len(text) for text in decoded])

        in_word = ~np.isin(
            self.characters,
            np.array(list(string.whitespace.encode()), np.uint32),
            kind="sort",
        )
        follows_boundary = np.concatenate([[True], ~in_word])
        follows_boundary[self.character_offsets] = True
        is_word_start = in_word & follows_boundary[:-1]
        self.word_offsets = np.searchsorted(
            np.flatnonzero(is_word_start), self.character_offsets
        )
        word_chars = self.characters[in_word]
        self.letter_offsets = np.append(
            np.flatnonzero(is_word_start[in_word]), len(word_chars)
        )
        positional_hashes = _mix_hashes(
            places(self.letter_offsets).view(np.uint64) << 21 | word_chars
        )
        self.words = sums(
            _mix_hashes(positional_hashes), self.letter_offsets, np.uint64
        )

    def counts(self) -> dict[str, np.ndarray]:
        """Return the per-text counts used by the fixed quality rules, keyed by name."""
        lines_by_text = [
            [line for line in text.split(b"\n") if line.strip()] for text in self.raw
        ]
        return {
            "n_words": np.diff(self.word_offsets),
            "word_chars": np.diff(self.letter_offsets[self.word_offsets]),
            "n_symbols": np.array(
                [len(text) - len(text.translate(None, SYMBOLS)) for text in self.raw]
            ),
            "n_dup_lines": np.array(
                [len(lines) - len(set(lines)) for lines in lines_by_text]
            ),
            "n_repeat_words": self._repeated_words(),
        }

    def ngram_buckets(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield (hash buckets, text offsets) for each character and word n-gram order, one bucket per end position.

        A word equal to the previous word is replaced by a sentinel, so consecutive repeats hash alike for any word.
        """
        words = np.where(
            self.words == _lag(self.words, self.word_offsets), np.uint64(1), self.words
        )
        sequences = (self.characters, self.character_offsets, CHARACTER_ORDERS), (
            words,
            self.word_offsets,
            WORD_ORDERS,
        )
        for tokens, offsets, max_order in sequences:
            hashes = np.zeros_like(tokens)
            for _ in range(max_order):
                hashes = _mix_hashes(_lag(hashes, offsets) + tokens)
                yield (hashes >> (8 * tokens.itemsize - BUCKET_BITS)).astype(
                    np.intp
                ), offsets

    def _repeated_words(self) -> np.ndarray:
        """Count each text's words in repeated windows. Hashes only prefilter texts; counts use the actual words."""
        text_indices = parent_indices(self.word_offsets)
        n_windows = max(len(text_indices) - REPEAT_WINDOW_WORDS + 1, 0)
        hashes = text_indices[:n_windows].astype(np.uint64)
        for shift in range(REPEAT_WINDOW_WORDS):
            hashes = (
                hashes * _HASH_MULTIPLIERS[8] + self.words[shift : shift + n_windows]
            )
        sorted_keys = np.sort(
            text_indices[:n_windows].view(np.uint64) << 40 | hashes >> 24
        )
        repeat_counts = np.zeros(len(self.raw), np.int64)
        for candidate in np.unique(
            sorted_keys[1:][sorted_keys[1:] == sorted_keys[:-1]] >> 40
        ).tolist():
            repeat_counts[candidate] = _count_words_in_repeated_windows(
                self.raw[candidate].split()
            )
        return repeat_counts


def _count_words_in_repeated_windows(words: list[bytes]) -> int:
    windows = list(zip(*(words[shift:] for shift in range(REPEAT_WINDOW_WORDS))))
    occurrences = Counter(windows)
    starts = np.flatnonzero(np.fromiter(map(occurrences.get, windows), np.int64) > 1)
    return int(
        np.minimum(np.diff(starts, append=len(words)), REPEAT_WINDOW_WORDS).sum()
    )


def _mix_hashes(values: np.ndarray) -> np.ndarray:
    values = values * _HASH_MULTIPLIERS[values.itemsize]
    values ^= values >> (4 * values.itemsize)
    return values


def _lag(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the previous value within each text, or zero at the start of a text."""
    shifted = np.concatenate([np.zeros(1, values.dtype), values])
    shifted[offsets] = 0
    return shifted[:-1]
