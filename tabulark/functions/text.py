"""Word tokenization helpers."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

# A word is a run of letters, numbers and underscores in any script. Java's \w would match ASCII only.
WORD_PATTERN = r"[\p{L}\p{N}_]+"


def tokens(text: Column) -> Column:
    """Tokenize the full text into lowercase words, preserving order and duplicates."""
    return F.regexp_extract_all(F.lower(text), F.lit(WORD_PATTERN), 0)


def count_occurrences(words: Column, word: Column | str) -> Column:
    """Count the occurrences of `word` in the array `words`."""
    return F.size(words) - F.size(F.array_remove(words, word))


def lookup_vocabulary_indices(
    documents: pa.Array, vocabulary: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row and vocabulary index of each in-vocabulary word in tokenized documents. Runs on executors."""
    row_indices = np.repeat(
        np.arange(len(documents)),
        pc.list_value_length(documents).fill_null(0).to_numpy(),
    )
    vocab_indices = (
        pc.index_in(documents.flatten(), vocabulary).fill_null(-1).to_numpy()
    )
    return row_indices[vocab_indices >= 0], vocab_indices[vocab_indices >= 0]
