"""Quality filtering: fixed rules on length and repetition, then a calibrated logistic regression on hashed n-grams."""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabulark.functions.splits import uniform_draw
from tabulark.llm.batches import (
    apply_in_slices,
    parent_indices,
    sums,
    to_list,
    to_struct,
)
from tabulark.llm.ngrams import BUCKET_BITS, ScannedTexts
from tabulark.llm.optimize import minimize, sigmoid
from tabulark.llm.storage import materialize
from tabulark.llm.text import or_empty
from tabulark.runtime import repartition_if_needed

N_BUCKETS = 1 << BUCKET_BITS
CALIBRATE_ONE_IN = 4
ASSESSMENT_SCHEMA = (
    "n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint, "
    "base_failed boolean, kept boolean, probability double"
)


@dataclass(frozen=True)
class QualityThresholds:
    """Thresholds a text must meet to pass the filter. They are fixed rather than derived from the corpus."""

    min_words: int = 20
    max_repeat_percent: int = 30
    min_probability: float = 0.5


@dataclass(frozen=True)
class QualityTrainingConfig:
    """Training settings. The sample is capped at `max_rows` full texts and `max_entries` non-zero features in total."""

    max_rows: int = 2000
    max_entries: int = 3_000_000
    penalty: float = 1e-3
    steps: int = 25
    seed: int = 0


@dataclass(frozen=True)
class QualityModel:
    """Linear model that maps relative frequencies of hashed n-grams to calibrated log-odds of good quality."""

    weights: np.ndarray
    bias: float

    def assess(
        self, text: Column | str, thresholds: QualityThresholds = QualityThresholds()
    ) -> Column:
        """Return a struct of full-text counts, `base_failed`, `kept` and the `probability` of good quality.

        The counts are `n_words`, `word_chars` (code points in words), `n_symbols`, `n_dup_lines` (lines that contain a
        word and duplicate an earlier line) and `n_repeat_words` (words covered by a repeated 8-gram). `base_failed`
        means the text is too short or too repetitive; `kept` means it passes both rules and the probability threshold.

        Null text is treated as empty and fails. Rows are scored independently without a shuffle, so duplicate rows,
        extra columns and empty tables need no special handling.
        """

        def assess_slice(texts: pa.Array) -> pa.Array:
            scanned = ScannedTexts(texts)
            counts = scanned.counts()
            probability = self._probabilities(scanned)
            is_repetitive = (
                100 * counts["n_repeat_words"]
                > thresholds.max_repeat_percent * counts["n_words"]
            )
            base_failed = (counts["n_words"] < thresholds.min_words) | is_repetitive
            passes_filter = ~base_failed & (probability >= thresholds.min_probability)
            return to_struct(
                **counts,
                base_failed=base_failed,
                kept=passes_filter,
                probability=probability,
            )

        return apply_in_slices(assess_slice, ASSESSMENT_SCHEMA, or_empty(text), 1 << 18)

    def _probabilities(self, scanned: ScannedTexts) -> np.ndarray:
        log_odds = self.bias
        for buckets, offsets in scanned.ngram_buckets():
            log_odds = log_odds + sums(
                self.weights.take(buckets), offsets
            ) / np.maximum(np.diff(offsets), 1)
        return sigmoid(log_odds).round(6)


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    config: QualityTrainingConfig = QualityTrainingConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "quality",
) -> QualityModel:
    """Fit a logistic regression on a bounded sample of the labelled documents and calibrate it with Platt scaling.

    A quarter of the sample is held out for calibration. The model is then refitted on the full sample, so it still
    learns rare kinds of low-quality text that appear only in the holdout set.

    Labels are 1 for good and 0 for bad. Null or other labels, null ids and labels with no matching document are
    ignored; an id with multiple labels gets the minimum. Unless both classes are present, the model predicts
    probability 1 for every text, so only the fixed rules apply.
    """
    texts = docs.select(
        F.col(id_column).alias("id"), or_empty(text_column).alias("text")
    )
    int_labels = labels.select(
        F.col(id_column).alias("id"), F.col(label_column).cast("int").alias("good")
    )
    sample = _sample_features(texts, int_labels.where("good IN (0, 1)"), config)
    targets = sample["good"].to_numpy().astype(np.float64)
    weights = np.zeros(N_BUCKETS, np.float32)
    if len(set(targets)) < 2:
        return QualityModel(weights, np.inf)

    features = sample["features"].combine_chunks()
    offsets, (buckets, values) = features.offsets.to_numpy(), map(
        np.asarray, features.flatten().flatten()
    )
    active_buckets, columns = np.unique(buckets, return_inverse=True)
    # Rows are sorted by label, so taking every nth row gives a stratified holdout set.
    holdout_mask = np.arange(len(targets)) % CALIBRATE_ONE_IN == CALIBRATE_ONE_IN - 1

    def compute_margins(params: np.ndarray) -> np.ndarray:
        return sums(params.take(columns) * values, offsets) + params[-1]

    def penalized_loss(
        sample_weights: np.ndarray, params: np.ndarray
    ) -> tuple[float, np.ndarray]:
        losses, errors = np.multiply(
            _log_loss(compute_margins(params), targets), sample_weights
        )
        gradient = (
            np.bincount(columns, np.repeat(errors, np.diff(offsets)) * values)
            + config.penalty * params[:-1]
        )
        return losses.sum() + config.penalty / 2 * (params[:-1] ** 2).sum(), np.append(
            gradient, errors.sum()
        )

    train_params = minimize(
        partial(penalized_loss, ~holdout_mask),
        np.zeros(len(active_buckets) + 1),
        config.steps,
    )
    scale, shift = _fit_platt_scaling(
        compute_margins(train_params)[holdout_mask], targets[holdout_mask]
    )
    final_params = minimize(
        partial(penalized_loss, np.ones(len(targets))), train_params, config.steps
    )
    weights[active_buckets] = scale * final_params[:-1]
    return QualityModel(weights, float(scale * final_params[-1] + shift))


def _sample_features(
    texts: DataFrame, labels: DataFrame, config: QualityTrainingConfig
) -> pa.Table:
    sort_keys = [uniform_draw("id", seed=config.seed), "id"]
    matched_labels = (
        labels.groupBy("id")
        .agg(F.min("good").alias("good"))
        .join(texts.select("id"), "id", "semi")
    )
    sample = repartition_if_needed(texts).join(
        F.broadcast(
            materialize(
                matched_labels.orderBy(sort_keys).limit(config.max_rows), "sample"
            )
        ),
        "id",
    )
    features = apply_in_slices(
        _ngram_frequencies,
        "array<struct<bucket: int, share: float>>",
        F.col("text"),
        1 << 18,
    )
    features_df = materialize(
        sample.select("id", "good", features.alias("features")), "sample-features"
    )
    cumulative_entries = F.sum(F.size("features") + 1).over(Window.orderBy(sort_keys))
    ids_within_limit = (
        features_df.withColumn("so_far", cumulative_entries)
        .where(F.col("so_far") <= config.max_entries)
        .select("id")
    )
    return (
        features_df.join(F.broadcast(ids_within_limit), "id", "semi")
        .toArrow()
        .sort_by([("good", "ascending"), ("id", "ascending")])
    )


def _ngram_frequencies(texts: pa.Array) -> pa.ListArray:
    """Return each text's sparse n-gram frequencies, normalised per n-gram order and summed by hash bucket."""
    flat_indices, frequencies = [], []
    for buckets, offsets in ScannedTexts(texts).ngram_buckets():
        flat_indices.append(parent_indices(offsets) * N_BUCKETS + buckets)
        frequencies.append(1 / np.diff(offsets)[parent_indices(offsets)])
    unique_indices, inverse = np.unique(
        np.concatenate(flat_indices), return_inverse=True
    )
    totals = np.bincount(inverse, np.concatenate(frequencies)).astype(np.float32)
    entries = to_struct(
        bucket=(unique_indices % N_BUCKETS).astype(np.int32), share=totals
    )
    return to_list(
        entries, np.searchsorted(unique_indices, np.arange(len(texts) + 1) * N_BUCKETS)
    )


def _log_loss(
    log_odds: np.ndarray, targets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    return np.logaddexp(0, log_odds) - targets * log_odds, sigmoid(log_odds) - targets


def _fit_platt_scaling(margins: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Fit a scale and shift on held-out margins. Weak regularisation towards the identity stabilises small samples."""
    targets = np.where(
        labels == 1,
        (labels.sum() + 1) / (labels.sum() + 2),
        1 / (len(labels) - labels.sum() + 2),
    )
    inputs = np.column_stack([margins, np.ones(len(labels))])
    identity = np.array([1.0, 0.0])

    def loss(params: np.ndarray) -> tuple[float, np.ndarray]:
        losses, errors = _log_loss(inputs @ params, targets)
        return (
            losses.sum() + ((params - identity) ** 2).sum() / 2,
            errors @ inputs + params - identity,
        )

    return minimize(loss, identity, 50)
