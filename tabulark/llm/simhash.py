"""Near-duplicate detection using connected components of SimHash fingerprints linked by small Hamming distances."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabulark.llm.batches import flatten_lists, parent_indices, slices
from tabulark.llm.components import connected_components
from tabulark.llm.storage import materialize
from tabulark.llm.text import fold_case, or_empty, words
from tabulark.llm.vantage_trees import SHARD_ROWS, find_spanning_edges
from tabulark.llm.verdicts import filter_kept_documents
from tabulark.operators.joins import skewed_join
from tabulark.runtime import repartition_if_needed

SHINGLE_WORDS = 3
MAX_DISTANCE = 3


def fingerprints(texts: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Compute a 64-bit SimHash for each (`id`, `text`) row and return (`id`, `fingerprint`).

    A bit is set if it is set in more than half of the shingle hashes (XXH64, seed 42). A-Z are lowercased, and every
    occurrence of a shingle is counted. A text with fewer than `shingle_words` words forms a single shingle. A text
    that is null or has no words gets fingerprint zero.
    """

    def hash_shingles(tokens: Column) -> Column:
        def build_shingle(first_token: Column, index: Column) -> Column:
            return F.concat_ws(
                " ",
                first_token,
                *(F.get(tokens, index + offset) for offset in range(1, shingle_words))
            )

        first_tokens = F.slice(
            tokens, 1, F.greatest(F.size(tokens) - shingle_words + 1, F.lit(1))
        )
        return F.transform(
            first_tokens, lambda token, index: F.xxhash64(build_shingle(token, index))
        )

    def fingerprint_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in slices(batch["hashes"].value_lengths()):
                yield pa.record_batch(
                    {
                        "id": batch["id"][rows],
                        "fingerprint": _majority_bits(batch["hashes"][rows]),
                    }
                )

    # Bind the words to a lambda variable so that the text is tokenized once rather than once per shingle.
    hashes = F.transform(F.array(words(fold_case(or_empty("text")))), hash_shingles)[0]
    schema = texts.selectExpr("id", "0L AS fingerprint").schema
    return texts.select("id", hashes.alias("hashes")).mapInArrow(
        fingerprint_batches, schema
    )


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    id_column: str = "doc_id",
    text_column: str = "text",
    shard_rows: int = SHARD_ROWS,
) -> DataFrame:
    """Cluster near duplicates and return the id, `fingerprint`, `component_id` and `kept` for each row of `docs`.

    The search is exact: all fingerprints within Hamming distance `max_distance` are connected. `component_id` is the
    smallest id in a document's connected component, and the document with that id is kept. Texts that are null or have
    no words share fingerprint zero. Duplicate rows get identical results. A row with a null id is clustered normally,
    but is kept only if its component has no non-null id. Other columns of `docs` are ignored. Long texts are not
    truncated, and a tied bit resolves to 0. Empty input returns no rows.

    Fingerprints are deduplicated before the search, so exact duplicates add no search cost.
    """
    texts = repartition_if_needed(
        docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    )
    doc_fingerprints = materialize(fingerprints(texts, shingle_words), "fingerprints")
    groups = materialize(
        doc_fingerprints.groupBy("fingerprint").agg(F.min("id").alias("first_id")),
        "fingerprint-classes",
    )
    roots = connected_components(find_spanning_edges(groups, max_distance, shard_rows))
    with_root = groups.join(
        roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
    )
    with_root = with_root.withColumn("root", F.coalesce("root", "fingerprint"))
    component_ids = with_root.groupBy("root").agg(
        F.min("first_id").alias("component_id")
    )
    members = skewed_join(
        doc_fingerprints, skewed_join(with_root, component_ids, "root"), "fingerprint"
    )
    is_kept = F.col("id").eqNullSafe(F.col("component_id")).alias("kept")
    return members.select(
        F.col("id").alias(id_column), "fingerprint", "component_id", is_kept
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep the document with the smallest id in each component from `find_near_duplicates`.

    All columns are preserved, and duplicate rows are kept only once.
    """
    dedup_results = find_near_duplicates(
        docs, shingle_words, max_distance, id_column, text_column
    )
    return filter_kept_documents(docs, dedup_results, id_column, text_column)


def _majority_bits(hash_lists: pa.ListArray) -> pa.Array:
    """Compute the bitwise majority of each list of hashes.

    Counting byte values per list and byte position takes 8 passes, compared with 64 for individual bits.
    """
    hashes, offsets = flatten_lists(hash_lists)
    byte_to_bits = np.unpackbits(
        np.arange(256, dtype=np.uint8)[:, None], axis=1
    ).astype(np.float64)
    bin_offsets = parent_indices(offsets) * 256
    n_bins = len(hash_lists) * 256
    byte_columns = hashes.view(np.uint8).reshape(-1, 8).T
    bit_counts = [
        np.bincount(bin_offsets + values, minlength=n_bins).reshape(-1, 256)
        @ byte_to_bits
        for values in byte_columns
    ]
    return pa.array(
        np.packbits(2 * np.hstack(bit_counts) > np.diff(offsets)[:, None]).view(
            np.int64
        )
    )
