import zlib
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import functions as F

from corpus_pipeline import keep_known_languages
from tabulark.functions.splits import uniform_draw
from tabulark.llm.language_id import (
    WINDOW_BYTES,
    LanguageTrainingConfig,
    train_language_model,
)
from tabulark.llm.queries import document_languages
from tabulark.llm.recurrent import (
    PADDING,
    Weights,
    compute_gradients,
    initial_weights,
    predict_position_probabilities,
)
from tabulark.llm.sampling import sample_texts
from tabulark.runtime import run_concurrently
from tests.llm.support import collect_by_id, documents, prose, records
from tests.support import rows

SYLLABLES = {"aa": "ka lo mi ne su", "bb": "ak ol im en us", "cc": "да не мы ко ту"}
LABELLED_DOCS = [
    (n, prose(n, 60, SYLLABLES[lang]), lang)
    for n, lang in enumerate(list(SYLLABLES) * 20)
]
SCHEMA = "doc_id bigint, text string, lang string"


@pytest.fixture(scope="module")
def model(spark):
    edge_case_docs = [
        (None, None, "aa"),
        (100, "123", "dd"),
        (101, "words", None),
        LABELLED_DOCS[0],
    ]
    return train_language_model(
        documents(spark, LABELLED_DOCS + edge_case_docs, SCHEMA)
    )


def predict_languages(spark, model, texts, metric: str = "score") -> list[tuple]:
    predictions_df = documents(spark, list(enumerate(texts))).select(
        "doc_id", model.identify("text").alias("answer")
    )
    return [
        row[1:]
        for row in rows(predictions_df, "doc_id", "answer.language", f"answer.{metric}")
    ]


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    weights = Weights(
        *(param.astype(np.float64) for param in initial_weights(4, 3, rng))
    )
    windows = rng.integers(3, size=(7, 5))
    labels = rng.integers(3, size=5)
    windows[4:, 0] = PADDING

    def compute_loss(perturbed: Weights) -> float:
        return -np.log(
            predict_position_probabilities(perturbed, windows)[:, labels, np.arange(5)]
        )[windows != PADDING].mean()

    for name, param, gradient in zip(
        Weights._fields, weights, compute_gradients(weights, windows, labels)
    ):
        step = 1e-6 * rng.normal(size=param.shape)
        loss_delta = compute_loss(
            weights._replace(**{name: param + step})
        ) - compute_loss(weights._replace(**{name: param - step}))
        assert loss_delta == pytest.approx(2 * (gradient * step).sum(), rel=1e-5)


def test_predictions_use_bidirectional_context_and_ignore_padding():
    weights = initial_weights(4, 3, np.random.default_rng(0))
    window = np.array([[1], [2], [3]])
    baseline = predict_position_probabilities(weights, window)
    np.testing.assert_allclose(
        predict_position_probabilities(weights, np.vstack([window, [[PADDING]] * 5]))[
            :3
        ],
        baseline,
        rtol=1e-6,
    )
    assert not np.allclose(
        predict_position_probabilities(weights, np.array([[9], [2], [3]]))[1],
        baseline[1],
    )
    assert not np.allclose(
        predict_position_probabilities(weights, np.array([[1], [2], [9]]))[1],
        baseline[1],
    )


def test_job_accuracy_on_held_out_docs(spark, data_dir):
    predictions = collect_by_id(document_languages(spark, data_dir))
    docs = records(data_dir, "documents")
    assert len(predictions) == len(docs)
    assert all(
        row["held_out"] == (zlib.crc32(str(doc_id).encode()) % 3 == 1)
        for doc_id, row in predictions.items()
    )
    assert all(0 <= row["score"] <= 1 for row in predictions.values())
    held_out_docs = [
        doc
        for doc in docs
        if predictions[doc["doc_id"]]["held_out"] and doc["text"] and doc["lang"]
    ]
    assert (
        np.mean(
            [
                predictions[doc["doc_id"]]["lang_pred"] == doc["lang"]
                for doc in held_out_docs
            ]
        )
        > 0.98
    )


def test_distinguishes_languages_with_same_alphabet_by_letter_order(spark, model):
    predictions = predict_languages(
        spark, model, [prose(999, 40, syllables) for syllables in SYLLABLES.values()]
    )
    assert (
        [language for language, score in predictions if score > 0.9]
        == list(model.languages)
        == list(SYLLABLES)
    )


def test_mixed_language_text_has_proportional_score_and_high_certainty(spark, model):
    mixed = [f"{prose(1, 10_000, 'ka lo mi')} {prose(2, 20_000, 'ak ol im')}"]
    assert predict_languages(spark, model, mixed) == [
        ("bb", pytest.approx(2 / 3, abs=0.05))
    ]
    assert predict_languages(spark, model, mixed, "certainty") == [
        ("bb", pytest.approx(1, abs=0.05))
    ]


def test_texts_without_letters_are_undetermined(spark, model):
    *undetermined, (language, _) = predict_languages(
        spark, model, [None, "", " \n", "12 + 3 \U0001f600", "ту"]
    )
    assert (undetermined, language) == ([("und", 0.0)] * 4, "cc")


def test_unknown_scripts_do_not_contribute_to_any_language_score(spark, model):
    known_text = prose(7, 200, SYLLABLES["bb"])
    texts = [
        "漢字かな" * 50,
        prose(7, 50, "κα λο μι"),
        f"{known_text} {'字' * (len(known_text) // 3)}",
        f"{known_text} \U0001f600",
    ]
    for metric in ("score", "certainty"):
        unknown, unknown_with_spaces, half_known, known_with_emoji = predict_languages(
            spark, model, texts, metric
        )
        assert unknown == ("aa", 0.0) and unknown_with_spaces[1] < 0.2
        assert half_known == ("bb", pytest.approx(0.5, abs=0.05))
        assert known_with_emoji == ("bb", pytest.approx(1, abs=0.05))


def test_model_without_labelled_examples_predicts_undetermined(spark):
    empty_model = train_language_model(documents(spark, [(1, "words", None)], SCHEMA))
    assert predict_languages(spark, empty_model, ["words"]) == [("und", 0.0)]


def test_training_is_invariant_to_ids_row_order_and_duplicates(spark, model):
    renumbered = [
        (-doc_id, text, lang) for doc_id, text, lang in LABELLED_DOCS[::-1] * 2
    ]
    retrained_model = train_language_model(
        documents(spark, renumbered, SCHEMA).repartition(3)
    )
    np.testing.assert_array_equal(retrained_model.weights.output, model.weights.output)


def make_corpus_with_duplicates(spark, n_copies: int):
    """Build a corpus of five `cc` texts, each repeated `n_copies` times, and 20,000 distinct `aa` texts."""
    duplicates_df = spark.range(0, 5 * n_copies, 1, 1).selectExpr(
        "concat('да не мы ко ту ', id % 5) text", "'cc' lang"
    )
    return duplicates_df.union(
        spark.range(0, 20_000, 1, 2).selectExpr("concat('ka lo mi ne su ', id)", "'aa'")
    )


def test_every_sample_includes_language_with_few_heavily_duplicated_texts(spark):
    docs_df = make_corpus_with_duplicates(spark, 2_000)
    samples = run_concurrently(
        spark,
        (
            lambda seed=seed: sample_texts(docs_df, F.col("lang"), 50, seed)
            for seed in range(20)
        ),
    )
    assert all(
        sample["stratum"].to_pylist() == ["aa"] * 45 + ["cc"] * 5
        for sample, _ in samples
    )
    expected_df = docs_df.where("lang = 'aa'").orderBy(uniform_draw("text")).limit(45)
    assert rows(samples[0][1].where("lang = 'aa'"), "text") == rows(expected_df, "text")


def test_duplicate_count_does_not_change_model(spark):
    baseline_model, duplicates_model = (
        train_language_model(make_corpus_with_duplicates(spark, n_copies))
        for n_copies in (1, 10_000)
    )
    np.testing.assert_array_equal(
        baseline_model.weights.output, duplicates_model.weights.output
    )
    filtered_df = keep_known_languages(
        spark, make_corpus_with_duplicates(spark, 2_000), "", languages=["cc"]
    )
    assert rows(filtered_df.groupBy("lang").count()) == [("cc", 10_000)]


def test_training_covers_all_sections_of_long_text(spark):
    sections = [
        prose(n, 4_000, syllables)
        for n, syllables in enumerate(["ka lo mi", "κα λο μι", "да не мы"])
    ]
    docs_df = documents(
        spark,
        [(1, " ".join(sections), "zz"), (2, prose(3, 50, "ak ol im"), "bb")],
        SCHEMA,
    )
    predictions = predict_languages(
        spark,
        train_language_model(docs_df, LanguageTrainingConfig(max_rows=2)),
        [section[:300] for section in sections],
    )
    assert [language for language, score in predictions if score > 0.8] == ["zz"] * 3


def test_score_is_unweighted_mean_over_positions_and_ties_resolve_to_first_language(
    spark, model
):
    text = f"{prose(5, 70, SYLLABLES['bb'])} {prose(6, 30, SYLLABLES['cc'])}"
    text_bytes = np.array(list(text.encode()))
    windows = (
        text_bytes[start : start + WINDOW_BYTES, None]
        for start in range(0, len(text_bytes), WINDOW_BYTES)
    )
    means = np.concatenate(
        [
            predict_position_probabilities(model.weights, window)[:, :, 0]
            for window in windows
        ]
    ).mean(axis=0)
    assert predict_languages(spark, model, [text]) == [
        (model.languages[means.argmax()], pytest.approx(means.max(), abs=1e-4))
    ]
    zero_weight_model = replace(
        model, weights=Weights(*map(np.zeros_like, model.weights))
    )
    assert predict_languages(spark, zero_weight_model, [text]) == [
        ("aa", pytest.approx(1 / 3, abs=1e-4))
    ]
