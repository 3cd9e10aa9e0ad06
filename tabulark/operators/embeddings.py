"""Text encoders: functions that map a DataFrame with a unique `id` and a `text` to one with `id` and `embedding`."""

from collections.abc import Callable, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabulark.functions.arrow import to_contiguous_array, in_slices, to_lists, to_matrix
from tabulark.functions.text import lookup_vocabulary_indices, tokens
from tabulark.functions.workers import cache_per_worker
from tabulark.operators.joins import skewed_join
from tabulark.runtime import MAX_BROADCAST_BYTES, MAX_BROADCAST_ROWS, collect_if_small

TextEncoder = Callable[[DataFrame], DataFrame]
SentenceModel = Callable[[Sequence[str]], np.ndarray]


def word_vector_encoder(
    word_vectors: DataFrame, max_shared_words: int = MAX_BROADCAST_ROWS
) -> TextEncoder:
    """Build an encoder that L2-normalises the sum of a text's in-vocabulary word vectors. A zero sum stays zero.

    `word_vectors` has `token` and `embedding` columns. The output also includes `n_known_tokens` per text. A small
    vocabulary is broadcast to avoid shuffling the texts; a large one is joined on `token`.
    """
    vectors = word_vectors.select("token", "embedding")
    if (first_row := vectors.first()) is None:
        raise ValueError("there are no word vectors")
    size = len(first_row.embedding)
    collected = collect_if_small(
        vectors, min(max_shared_words, MAX_BROADCAST_BYTES // (4 * size))
    )
    if collected is None:
        return partial(_encode_by_join, vectors, size)
    if set(pc.list_value_length(collected["embedding"]).to_pylist()) != {size}:
        raise ValueError("word vectors must all have the same length")
    return partial(
        _encode_by_lookup,
        to_contiguous_array(collected["token"]),
        to_matrix(collected["embedding"]).T.copy(),
    )


def sentence_model_encoder(
    load_model: Callable[[], SentenceModel], batch_size: int = 256
) -> TextEncoder:
    """Build an encoder from a model that maps texts to a matrix. Workers cache the model across consecutive tasks."""

    def encode(texts: DataFrame) -> DataFrame:
        get_model = cache_per_worker(texts.sparkSession.sparkContext, load_model)

        def embed(batch: pa.Array) -> pa.Array:
            return to_lists(np.asarray(get_model()(batch.to_pylist()), float))

        return texts.select(
            "id",
            in_slices(embed, "array<double>", "text", rows=batch_size).alias(
                "embedding"
            ),
        )

    return encode


def _encode_by_lookup(
    vocabulary: pa.Array, dimensions: np.ndarray, texts: DataFrame
) -> DataFrame:
    def embed(documents: pa.Array) -> pa.Array:
        doc_indices, token_ids = lookup_vocabulary_indices(documents, vocabulary)
        sums = np.column_stack(
            [
                np.bincount(doc_indices, values[token_ids], len(documents))
                for values in dimensions
            ]
        )
        norms = np.linalg.norm(sums, axis=1, keepdims=True)
        counts = np.bincount(doc_indices, minlength=len(documents))
        embeddings = sums / np.where(norms > 0, norms, 1)
        return pa.StructArray.from_arrays(
            [counts.astype(np.int32), to_lists(embeddings)],
            ["n_known_tokens", "embedding"],
        )

    encoded = in_slices(
        embed,
        "n_known_tokens int, embedding array<double>",
        tokens(F.col("text")),
        rows=10_000,
    )
    return texts.select("id", encoded.alias("encoded")).select("id", "encoded.*")


def _encode_by_join(vectors: DataFrame, size: int, texts: DataFrame) -> DataFrame:
    sums_sql = ", ".join(
        f"coalesce(sum(double(embedding[{i}])), 0D)" for i in range(size)
    )
    text_tokens = texts.select(
        "id", F.explode_outer(tokens(F.col("text"))).alias("token")
    )
    return (
        skewed_join(text_tokens, vectors, "token", how="left")
        .groupBy("id")
        .agg(
            F.count("embedding").cast("int").alias("n_known_tokens"),
            F.expr(f"array({sums_sql}) AS total"),
        )
        .withColumn(
            "length", F.expr("sqrt(aggregate(total, 0D, (sum, x) -> sum + x * x))")
        )
        .selectExpr(
            "id",
            "n_known_tokens",
            "if(length = 0, total, transform(total, x -> x / length)) AS embedding",
        )
    )
