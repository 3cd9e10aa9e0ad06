"""Pipeline from raw documents to packed training sequences: language ID, quality filtering, deduplication, packing.

Each stage takes the session, the previous stage's output, and the data directory. Every stage except the last returns a
subset of its input rows with the same schema. Null texts are treated as empty, long texts are not truncated,
deduplication keeps one of each set of duplicate rows, and empty input produces empty output.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabulark.llm.exact_dedup import drop_exact_duplicates
from tabulark.llm.language_id import has_letter, train_language_model
from tabulark.llm.quality import train_quality_model
from tabulark.llm.queries import packing_plan
from tabulark.llm.simhash import drop_near_duplicates
from tabulark.llm.storage import RollingCheckpoint, read_table
from tabulark.runtime import repartition_if_needed

MIN_LANGUAGE_CONFIDENCE = 0.6


def keep_known_languages(
    spark: SparkSession,
    docs: DataFrame,
    sf_dir: str,
    languages: Sequence[str] | None = None,
) -> DataFrame:
    """Drop documents that have no letters or that the byte-level model cannot assign to the languages in `lang`.

    Texts that quote other known languages are kept. If `languages` is given, it must include the predicted language.
    If no document has a language label, only the letter check applies.
    """
    model = train_language_model(docs)
    if not model.languages:
        return docs.where(has_letter("text"))
    scored = repartition_if_needed(docs).select(
        F.struct("*").alias("row"), model.identify("text").alias("found")
    )
    is_allowed = F.col("found.language").isin(
        list(model.languages if languages is None else languages)
    )
    return scored.where(
        is_allowed & (F.col("found.certainty") >= MIN_LANGUAGE_CONFIDENCE)
    ).select("row.*")


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, too repetitive, or classified as low quality by a model trained on `labels`."""
    model = train_quality_model(docs, read_table(spark, sf_dir, "labels"))
    return repartition_if_needed(docs).where(model.assess("text")["kept"])


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop exact duplicates, ignoring ASCII case and keeping the document with the largest id."""
    return drop_exact_duplicates(docs, keep="largest", ignore_case=True)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near duplicates by SimHash fingerprint, keeping the document with the smallest id in each cluster."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document segment, with its position in a sequence of at most 1,024 tokens."""
    return packing_plan(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("quality_rules", keep_good_quality),
    ("exact_dedup", drop_copies),
    ("simhash_near_dedup", drop_near_copies),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, checkpointing each result to shared storage for the next stage to read.

    A stage's tables are deleted once the next checkpoint is complete, so only the final one remains after a run.
    """
    docs = read_table(spark, sf_dir, "documents")
    checkpoint = RollingCheckpoint()
    for name, stage in STAGES:
        docs = checkpoint.advance(partial(stage, spark, docs, sf_dir), name)
    return docs
