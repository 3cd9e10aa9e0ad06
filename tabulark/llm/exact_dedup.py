"""Exact deduplication: group by a 128-bit content hash, then compare bytes to rule out collisions."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabulark.llm.storage import materialize
from tabulark.llm.text import fold_case, or_empty
from tabulark.llm.verdicts import filter_kept_documents
from tabulark.llm.wide_joins import wide_join
from tabulark.operators.joins import skewed_join
from tabulark.runtime import repartition_if_needed

KEEP_AGGREGATES = {"smallest": F.min, "largest": F.max}


def md5_bytes(content: Column) -> Column:
    """Return the 128-bit MD5 digest as binary. Collision attacks are harmless because bytes are compared afterwards."""
    return F.unhex(F.md5(content))


def find_exact_duplicates(
    docs: DataFrame,
    keep: str = "smallest",
    ignore_case: bool = False,
    id_column: str = "doc_id",
    text_column: str = "text",
    content_hash: Callable[[Column], Column] = md5_bytes,
) -> DataFrame:
    """Return each input row's id, `keep_id`, `group_size`, `kept` and the `text_sha256` of the compared content.

    Each duplicate group keeps the id selected by `keep` ("smallest" or "largest"); `ignore_case` lowercases A-Z first.
    Null text is treated as empty. Repeated rows each count toward the group size and get the same result. A null id is
    kept only if its group has no other id. Texts are compared in full regardless of length, empty input returns no
    rows, and other columns of `docs` are ignored.

    Texts with a unique hash skip the byte comparison. The rest are grouped by their bytes with map-side partial
    aggregation, so a heavily duplicated text is shuffled to its reducer only once per task.
    """
    if keep not in KEEP_AGGREGATES:
        raise ValueError(f"keep must be one of {sorted(KEEP_AGGREGATES)}, not {keep!r}")
    texts = docs.select(
        F.col(id_column).alias("id"), or_empty(text_column).alias("text")
    )
    content = (
        (fold_case(F.col("text")) if ignore_case else F.col("text"))
        .cast("binary")
        .alias("content")
    )
    agg_exprs = KEEP_AGGREGATES[keep]("id").alias("keep_id"), F.count("*").alias(
        "group_size"
    )

    def compute_hashes(df: DataFrame) -> DataFrame:
        hash_columns = {
            "hash": content_hash(F.col("content")),
            "text_sha256": F.sha2("content", 256),
        }
        return df.select("id", content).withColumns(hash_columns)

    hashes = materialize(
        compute_hashes(repartition_if_needed(texts)).drop("content"), "content-hashes"
    )
    group_members = skewed_join(
        hashes,
        materialize(hashes.groupBy("hash").agg(*agg_exprs), "hash-groups"),
        "hash",
    )
    candidate_ids = materialize(
        group_members.where("group_size > 1").select("id"), "copied-ids"
    )
    candidates = compute_hashes(wide_join(texts, candidate_ids, "id", "semi"))
    distinct_counts = (
        candidates.select("hash", "content").distinct().groupBy("hash").count()
    )
    collisions = materialize(
        distinct_counts.where("count > 1").select("hash"), "hash-collisions"
    )
    if not collisions.isEmpty():
        colliding_docs = skewed_join(candidates, collisions, "hash", how="semi")
        regrouped = skewed_join(
            colliding_docs, colliding_docs.groupBy("content").agg(*agg_exprs), "content"
        ).drop("content")
        group_members = skewed_join(
            group_members, collisions, "hash", how="anti"
        ).unionByName(regrouped)
    is_kept = F.col("id").eqNullSafe(F.col("keep_id")).alias("kept")
    return group_members.select(
        F.col("id").alias(id_column), "keep_id", "group_size", is_kept, "text_sha256"
    )


def drop_exact_duplicates(
    docs: DataFrame,
    keep: str = "smallest",
    ignore_case: bool = False,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return the rows that `find_exact_duplicates` keeps, with all their columns. Repeated rows appear once."""
    dedup_results = find_exact_duplicates(
        docs, keep, ignore_case, id_column, text_column
    )
    return filter_kept_documents(docs, dedup_results, id_column, text_column)
