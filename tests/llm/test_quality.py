import math
import re
from functools import reduce

import numpy as np
import pytest

from tabulark.llm.quality import (
    N_BUCKETS,
    QualityModel,
    QualityThresholds,
    QualityTrainingConfig,
    train_quality_model,
)
from tabulark.llm.queries import document_quality
from tabulark.llm.storage import read_table
from tests.llm.support import EDGE_CASE_TEXTS, collect_by_id, documents, prose, records

LABEL_SCHEMA = "doc_id bigint, quality int"


def reference_counts(text: str | None) -> dict:
    word_pattern = re.compile(r"[^\x20\x09-\x0D]+")
    words = word_pattern.findall(text or "")
    lines = (text or "").split("\n")
    ngram_starts = {}
    for i in range(len(words) - 7):
        ngram_starts.setdefault(" ".join(words[i : i + 8]), []).append(i)
    repeated_positions = {
        i + j
        for starts in ngram_starts.values()
        if len(starts) > 1
        for i in starts
        for j in range(8)
    }
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": len(re.findall("[#*$%&|<>]", text or "")),
        "n_dup_lines": sum(
            bool(word_pattern.search(line)) and line in lines[:i]
            for i, line in enumerate(lines)
        ),
        "n_repeat_words": len(repeated_positions),
        "base_failed": len(words) < 20
        or 100 * len(repeated_positions) > 30 * len(words),
    }


def collect_assessments(
    model, docs, thresholds: QualityThresholds = QualityThresholds()
) -> dict[int, dict]:
    return collect_by_id(
        docs.select("doc_id", model.assess("text", thresholds).alias("answer")).select(
            "doc_id", "answer.*"
        )
    )


@pytest.fixture(scope="module")
def model(spark, data_dir):
    labels = read_table(spark, data_dir, "labels").where("doc_id % 2 = 0")
    return train_quality_model(read_table(spark, data_dir, "documents"), labels)


def test_job_counts_match_reference(spark, data_dir):
    actual = collect_by_id(document_quality(spark, data_dir))
    for doc in records(data_dir, "documents"):
        row = actual.pop(doc["doc_id"])
        assert reference_counts(doc["text"]).items() <= row.items()
        assert row["kept"] == (not row["base_failed"] and row["probability"] >= 0.5)
    assert not actual


def test_counts_match_reference_on_edge_cases(spark, model):
    def make_text(n_words: int, prefix: str = "w") -> str:
        return " ".join(f"{prefix}{n}" for n in range(n_words))

    boundary_texts = [
        f"{make_text(15)} {make_text(n, 'v')}\n{make_text(15)}" for n in (69, 70)
    ]
    boundary_texts += [make_text(19), make_text(20)]
    texts = [
        *EDGE_CASE_TEXTS,
        *boundary_texts,
        make_text(8),
        make_text(8),
        "x " * 8,
        "x " * 9,
        prose(0, 60_000) * 2,
    ]
    actual = collect_assessments(
        model, documents(spark, list(enumerate(texts))).coalesce(1)
    )
    for doc_id, text in enumerate(texts):
        assert reference_counts(text).items() <= actual[doc_id].items()
    assert (
        collect_assessments(model, documents(spark, list(enumerate(texts))[::-1]))
        == actual
    )


def test_model_is_accurate_and_calibrated_on_held_out_labels(spark, data_dir, model):
    results = collect_assessments(
        model, read_table(spark, data_dir, "documents").where("text IS NOT NULL")
    )
    held_out = [
        row
        for row in records(data_dir, "labels")
        if row["doc_id"] % 2 and row["quality"] is not None
    ]
    pairs = [
        (results[row["doc_id"]]["probability"], row["quality"])
        for row in held_out
        if row["doc_id"] in results
    ]
    probabilities, labels = np.array(pairs).T
    assert np.mean((probabilities >= 0.5) == labels) > 0.97
    assert (
        np.mean((probabilities - labels) ** 2) < 0.02
        and abs(probabilities.mean() - labels.mean()) < 0.04
    )


def test_training_labels_determine_positive_class(spark):
    docs = documents(
        spark,
        [(n, prose(n, 50, "ka lo mi" if n % 2 else "zu xe qi")) for n in range(80)]
        + [(90, None)],
    )
    edge_case_labels = [(None, 1), (1, None), (1, 1), (2, 7), (500, 0), (90, 0)]
    for parity in (0, 1):
        labels = documents(
            spark,
            [(n, int(n % 2 == parity)) for n in range(40)] + edge_case_labels,
            LABEL_SCHEMA,
        )
        model = train_quality_model(docs, labels, QualityTrainingConfig(max_rows=30))
        assert {
            key for key, row in collect_assessments(model, docs).items() if row["kept"]
        } == set(range(parity, 80, 2))
    assert not any(
        row["kept"]
        for row in collect_assessments(
            model, docs, QualityThresholds(min_words=51)
        ).values()
    )


def test_single_class_labels_fall_back_to_heuristic_rules(spark):
    docs = documents(spark, [(1, prose(1, 50)), (2, "short")])
    actual = collect_assessments(
        train_quality_model(docs, documents(spark, [(1, 0)], LABEL_SCHEMA)), docs
    )
    assert [(actual[key]["kept"], actual[key]["probability"]) for key in (1, 2)] == [
        (True, 1.0),
        (False, 1.0),
    ]


def test_probability_matches_hashed_ngram_reference(spark):
    def mix_bits(value: int, bits: int = 64) -> int:
        product = value * (0x9E3779B97F4A7C15 >> 64 - bits) % 2**bits
        return product ^ product >> bits // 2

    def reference_probability(text: str) -> float:
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        word_hashes = [
            sum(mix_bits(mix_bits(i << 21 | ord(c))) for i, c in enumerate(word))
            for word in words
        ]
        word_hashes = [
            1 if current == previous else current
            for previous, current in zip([0, *word_hashes], word_hashes)
        ]
        log_odds = model.bias
        for tokens, bits, orders in (
            (list(map(ord, text)), 32, (1, 2, 3)),
            (word_hashes, 64, (1, 2)),
        ):
            for ngram in (
                tokens[max(end - n, 0) : end]
                for n in orders
                for end in range(1, len(tokens) + 1)
            ):
                ngram_hash = reduce(
                    lambda acc, token: mix_bits(acc + token, bits), ngram, 0
                )
                log_odds += model.weights[ngram_hash * N_BUCKETS >> bits] / len(tokens)
        return 1 / (1 + math.exp(-log_odds))

    model = QualityModel(np.random.default_rng(0).normal(size=N_BUCKETS), 0.3)
    texts = [*EDGE_CASE_TEXTS, prose(1, 90)]
    actual = collect_by_id(
        documents(spark, list(enumerate(texts))).select(
            "doc_id", model.assess("text").alias("found")
        )
    )
    probabilities = [
        actual[doc_id]["found"]["probability"] for doc_id in range(len(texts))
    ]
    assert probabilities == pytest.approx(
        [reference_probability(text or "") for text in texts], abs=1e-6
    )
