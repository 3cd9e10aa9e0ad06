"""Language identification: a recurrent network classifies every byte, and predictions are pooled per document."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabulark.llm.batches import (
    apply_in_slices,
    flatten_bytes,
    lengths_to_offsets,
    parent_indices,
    places,
    sums,
    to_struct,
)
from tabulark.llm.recurrent import (
    PADDING,
    Weights,
    compute_gradients,
    initial_weights,
    predict_position_probabilities,
)
from tabulark.llm.sampling import sample_texts
from tabulark.models.optimizers import OPTIMIZERS

UNDETERMINED = "und"
MAX_LANGUAGES = 1000
WINDOW_BYTES = 128
WINDOWS_PER_BATCH = 512
MIN_SCRIPT_SHARE = 1e-4


@dataclass(frozen=True)
class LanguageTrainingConfig:
    """Training settings. `max_rows` caps the number of distinct full texts sampled, split equally across languages."""

    max_rows: int = 4000
    n_units: int = 16
    steps_per_language: int = 40
    batch_windows: int = 64
    window_bytes: int = 48
    rate: float = 0.03
    seed: int = 0


@dataclass(frozen=True)
class LanguageModel:
    """A language classifier: its labels, network weights, and a mask of the UTF-8 lead bytes of known characters."""

    languages: tuple[str, ...]
    weights: Weights | None = None
    is_familiar: np.ndarray | None = None

    def identify(self, text: Column | str) -> Column:
        """Return a struct with the most likely `language` and its `score`, the mean probability over the text's bytes.

        `certainty` is the mean of each byte's highest language probability. A text that mixes known languages has a
        low score but high certainty. Characters in a script that no trained language uses get zero probability, so
        they lower both values. Ties are broken by taking the first language by name.

        Text that is null or has no letters is `UNDETERMINED` with score 0, as is all text if the model has no
        languages. Texts are processed in full regardless of length, in consecutive windows. Rows are processed
        independently with no shuffle, so duplicate rows, other columns and empty input need no special handling.
        """
        input_text = F.when(
            has_letter(text), F.col(text) if isinstance(text, str) else text
        ).otherwise("")
        return apply_in_slices(
            self._identify,
            "language string, score double, certainty double",
            input_text,
        )

    def _identify(self, texts: pa.Array) -> pa.Array:
        data, offsets = flatten_bytes(pc.ascii_lower(texts))
        if not self.languages or not len(data):
            zeros = np.zeros(len(texts))
            return to_struct(
                language=pa.repeat(UNDETERMINED, len(texts)),
                score=zeros,
                certainty=zeros,
            )
        means = (
            self._totals(self._symbols(data), offsets)
            / np.maximum(np.diff(offsets), 1)[:, None]
        )
        scores, certainty = means[:, :-1], means[:, -1]
        labels = pa.array([UNDETERMINED, *self.languages]).take(
            np.where(np.diff(offsets), scores.argmax(axis=1) + 1, 0)
        )
        return to_struct(
            language=labels,
            score=scores.max(axis=1).round(4),
            certainty=certainty.round(4),
        )

    def _symbols(self, data: np.ndarray) -> np.ndarray:
        """Mask unknown characters with padding, since their untrained weights would give overconfident predictions."""
        is_known = self.is_familiar.take(data)
        continuation_indices = np.flatnonzero(data >> 6 == 0b10)
        # A UTF-8 character has up to three continuation bytes.
        for _ in range(3):
            is_known[continuation_indices] = is_known[continuation_indices - 1]
        return np.where(is_known, data, np.int16(PADDING))

    def _totals(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Sum byte probabilities per text: one column per language, then one for each byte's highest probability."""
        window_offsets = lengths_to_offsets(-(-np.diff(offsets) // WINDOW_BYTES))
        starts = (
            offsets[parent_indices(window_offsets)]
            + places(window_offsets) * WINDOW_BYTES
        )
        ends = offsets[parent_indices(window_offsets) + 1]
        totals = []
        for batch_start in range(0, len(starts), WINDOWS_PER_BATCH):
            batch = slice(batch_start, batch_start + WINDOWS_PER_BATCH)
            windows = _build_windows(data, starts[batch], ends[batch], WINDOW_BYTES)
            probabilities = (
                predict_position_probabilities(self.weights, windows)
                * (windows != PADDING)[:, None]
            )
            totals.append(
                np.column_stack(
                    [*probabilities.sum(axis=0), probabilities.max(axis=1).sum(axis=0)]
                )
            )
        return sums(np.concatenate(totals), window_offsets)


def has_letter(text: Column | str) -> Column:
    """Return whether the text contains a letter in any script."""
    return F.rlike(text, F.lit(r"\p{L}"))


def train_language_model(
    docs: DataFrame,
    config: LanguageTrainingConfig = LanguageTrainingConfig(),
    text_column: str = "text",
    language_column: str = "lang",
) -> LanguageModel:
    """Fit the network with Adam on random windows of a bounded sample. The result depends only on the distinct rows.

    Windows are drawn from any position in the sampled texts and extracted on the executors, so texts can be any length.
    Rows with a null language or no letters are ignored. If no rows remain, the model has no languages.
    """
    labelled_docs = docs.select(
        F.col(text_column).alias("text"),
        F.col(language_column).cast("string").alias("language"),
    )
    valid_docs = labelled_docs.where(F.col("language").isNotNull() & has_letter("text"))
    sample, texts = sample_texts(
        valid_docs, F.col("language"), config.max_rows, config.seed
    )
    if not len(sample):
        return LanguageModel(())
    languages, first_rows, counts = np.unique(
        sample["stratum"].to_pylist(), return_index=True, return_counts=True
    )
    if len(languages) > MAX_LANGUAGES:
        raise ValueError(f"more than {MAX_LANGUAGES:,} languages")

    rng = np.random.default_rng(config.seed)
    weights = initial_weights(config.n_units, len(languages), rng)
    n_steps = config.steps_per_language * len(languages)
    labels = rng.integers(len(languages), size=(n_steps, config.batch_windows))
    row_indices = first_rows[labels] + rng.integers(counts[labels])
    max_starts = np.maximum(
        sample["n_bytes"].to_numpy()[row_indices] - config.window_bytes, 0
    )
    data, offsets = _extract_byte_ranges(
        texts,
        row_indices.ravel(),
        rng.integers(max_starts + 1).ravel(),
        config.window_bytes,
    )

    adam_state = [(np.zeros_like(param), np.zeros_like(param)) for param in weights]
    for step, (starts, ends) in enumerate(
        zip(offsets[:-1].reshape(labels.shape), offsets[1:].reshape(labels.shape))
    ):
        windows = _build_windows(data, starts, ends, config.window_bytes)
        for param, gradient, moments in zip(
            weights, compute_gradients(weights, windows, labels[step]), adam_state
        ):
            param -= (
                config.rate
                * (1 - step / n_steps)
                * OPTIMIZERS["adam"](gradient, *moments, step + 1)
            )
    byte_counts = np.bincount(
        labels.ravel()[parent_indices(offsets)] * 256 + data,
        minlength=len(languages) * 256,
    ).reshape(-1, 256)
    is_common = (
        byte_counts > MIN_SCRIPT_SHARE * byte_counts.sum(axis=1, keepdims=True)
    ).any(axis=0)
    return LanguageModel(
        tuple(languages.tolist()), weights, is_common | (np.arange(256) < 128)
    )


def _extract_byte_ranges(
    texts: DataFrame, row_indices: np.ndarray, starts: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Extract up to `width` bytes per (row, start) pair. Return the concatenated, lowercased bytes and offsets."""
    ranges = pa.table(
        {
            "window_no": np.arange(len(row_indices)),
            "sample_no": row_indices,
            "start": starts,
        }
    )
    texts_with_ranges = texts.join(
        texts.sparkSession.createDataFrame(ranges), "sample_no"
    )
    windows = texts_with_ranges.selectExpr(
        "window_no", f"substring(binary(text), int(start) + 1, {width}) AS bytes"
    )
    data, offsets = flatten_bytes(
        windows.toArrow().sort_by("window_no")["bytes"].combine_chunks()
    )
    return np.frombuffer(data.tobytes().lower(), np.uint8), offsets


def _build_windows(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray, width: int
) -> np.ndarray:
    """Return one column of `width` symbols per start offset, padded past the end of its text."""
    positions = starts + np.arange(width)[:, None]
    return np.where(
        positions < ends, data.take(positions, mode="clip"), np.int16(PADDING)
    )
