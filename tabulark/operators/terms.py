"""Term counts and TF-IDF weights for documents with an `id` column and a `tokens` array column.

The weight is (occurrences / tokens in the document) * ln(documents / documents with the term), without smoothing.
The selected vocabulary is small, so weights are computed in a single pass without a shuffle.
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabulark.functions.text import count_occurrences
from tabulark.operators.ranking import top_overall
from tabulark.runtime import create_local_df


def frequent_terms(documents: DataFrame, n_terms: int) -> DataFrame:
    """Return the most frequent terms, breaking ties in code point order.

    The result has the columns `term`, `rank_no`, `n_occurrences` and `n_documents`.
    """
    top_terms = top_overall(
        _term_counts(documents), [-F.col("n_occurrences"), "term"], n_terms
    )
    return top_terms.select("term", "rank_no", "n_occurrences", "n_documents")


def compute_frequent_term_idf(documents: DataFrame, n_terms: int) -> dict[str, float]:
    """Compute the inverse document frequency of the top `n_terms` terms, most frequent first."""
    n_docs = documents.count()
    top_terms = (
        _term_counts(documents).orderBy(F.desc("n_occurrences"), "term").limit(n_terms)
    )
    return {row.term: math.log(n_docs / row.n_documents) for row in top_terms.collect()}


def compute_term_idf(documents: DataFrame, terms: Sequence[str]) -> dict[str, float]:
    """Compute the inverse document frequency of each given term, using 0 for terms absent from the corpus."""
    n_docs, *counts = documents.agg(
        F.count("*"), *(F.count_if(F.array_contains("tokens", t)) for t in terms)
    ).first()
    return {
        term: math.log(n_docs / count) if count else 0.0
        for term, count in zip(terms, counts)
    }


def term_weights(
    documents: DataFrame, idf_by_term: Mapping[str, float], keep_absent: bool = False
) -> DataFrame:
    """Compute TF-IDF weights as rows of `id`, `term`, `n_occurrences`, `n_tokens` and `weight`.

    Terms that do not occur in a document are omitted unless `keep_absent` is set.
    """
    vocabulary = create_local_df(
        documents.sparkSession, idf_by_term.items(), "term string, rarity double"
    )
    terms = F.lit(list(idf_by_term)) if keep_absent else F.array_distinct("tokens")
    return (
        documents.select("id", "tokens", F.explode(terms).alias("term"))
        .join(F.broadcast(vocabulary), "term")
        .withColumns(
            {
                "n_occurrences": count_occurrences(F.col("tokens"), F.col("term")),
                "n_tokens": F.size("tokens"),
            }
        )
        .selectExpr(
            "id",
            "term",
            "n_occurrences",
            "n_tokens",
            "n_occurrences / greatest(n_tokens, 1) * rarity weight",
        )
    )


def _term_counts(documents: DataFrame) -> DataFrame:
    # Tokens are sorted, so a term's first occurrence in a document is the one that differs from the previous token.
    is_first_occurrence = F.expr("NOT term <=> get(tokens, position - 1)")
    return (
        documents.select(F.sort_array("tokens").alias("tokens"))
        .select("tokens", F.posexplode_outer("tokens").alias("position", "term"))
        .where("term IS NOT NULL")
        .groupBy("term")
        .agg(
            F.count("*").alias("n_occurrences"),
            F.count_if(is_first_occurrence).alias("n_documents"),
        )
    )
