"""Restaurant feature extraction (vectors and token sets) and similarity search.

A restaurant's text is its description followed by its cuisine.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabulark.functions.columns import all_not_null, round_for_ranking
from tabulark.functions.text import tokens
from tabulark.jobs import job
from tabulark.operators.embeddings import TextEncoder, word_vector_encoder
from tabulark.operators.encoding import Encoding
from tabulark.operators.neighbors.token_sets import similar_set_pairs
from tabulark.operators.neighbors.vectors import approximate_nearest_vectors
from tabulark.operators.ranking import first_per_group
from tabulark.operators.terms import (
    compute_frequent_term_idf,
    frequent_terms,
    compute_term_idf,
    term_weights,
)
from tabulark.runtime import checkpoint, create_local_df
from tabulark.sources.tables import JobOutput, load

RESTAURANT_NUMERIC_COLUMNS = ("latitude", "longitude", "average_cost")
RESTAURANT_CATEGORICAL_COLUMNS = ("cuisine", "open_after_8pm")
N_TERMS = 100


def resolve_text_encoder(
    spark: SparkSession, data_dir: str, encoder: TextEncoder | None
) -> TextEncoder:
    """Return `encoder` if given; otherwise build one from the `word_vectors` table."""
    return encoder or word_vector_encoder(load(spark, data_dir, "word_vectors"))


def build_descriptions(restaurants: DataFrame) -> DataFrame:
    """Build one document per restaurant, with the columns `id`, `text` and `tokens`."""
    text = F.concat_ws(" ", "brief_description", "cuisine")
    return restaurants.select(
        F.col("restaurant_name").alias("id"),
        text.alias("text"),
        tokens(text).alias("tokens"),
    )


def place_vectors(restaurants: DataFrame) -> tuple[DataFrame, Encoding]:
    """Encode restaurants that have coordinates and a cost as unscaled vectors.

    The vectors include indicator features for cuisine and late opening.
    """
    valid_df = restaurants.where(all_not_null(RESTAURANT_NUMERIC_COLUMNS))
    encoding = Encoding.fit(
        valid_df, RESTAURANT_NUMERIC_COLUMNS, RESTAURANT_CATEGORICAL_COLUMNS
    )
    return (
        valid_df.select(
            F.col("restaurant_name").alias("id"), encoding.vector().alias("vector")
        ),
        encoding,
    )


def tfidf_cells(restaurants: DataFrame, n_terms: int = N_TERMS) -> DataFrame:
    """Return the sparse TF-IDF matrix entries for the most frequent terms, as `id`, `item` and `value`."""
    documents = build_descriptions(restaurants)
    weights = term_weights(documents, compute_frequent_term_idf(documents, n_terms))
    return checkpoint(weights.selectExpr("id", "term AS item", "weight AS value"))


def embedding_vectors(restaurants: DataFrame, encoder: TextEncoder) -> DataFrame:
    """Compute the text embedding of each restaurant."""
    return checkpoint(
        encoder(build_descriptions(restaurants).select("id", "text")).selectExpr(
            "id", "embedding AS vector"
        )
    )


@job
def restaurant_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Encode the catalogue as feature vectors. Writes the name of each vector element to `feature_names`."""
    vectors, encoding = place_vectors(load(spark, data_dir, "restaurants"))
    JobOutput(spark, output_dir, "restaurant_features").write(
        "feature_names", encoding.names_table(spark)
    )
    return vectors.toDF("restaurant_name", "features")


@job
def top_terms(spark: SparkSession, data_dir: str, n_terms: int = N_TERMS) -> DataFrame:
    """Find the most frequent terms in the catalogue. Stop words are not removed."""
    terms = frequent_terms(
        build_descriptions(load(spark, data_dir, "restaurants")), n_terms
    )
    return terms.withColumnRenamed("n_documents", "n_restaurants")


@job
def tfidf_matrix(
    spark: SparkSession, data_dir: str, n_terms: int = N_TERMS
) -> DataFrame:
    """Build the sparse restaurant-by-term TF-IDF matrix for the most frequent terms."""
    documents = build_descriptions(load(spark, data_dir, "restaurants"))
    weights = term_weights(documents, compute_frequent_term_idf(documents, n_terms))
    return weights.selectExpr(
        "id AS restaurant_name", "term", "n_occurrences", "weight"
    )


@job
def keyword_tfidf(
    spark: SparkSession, data_dir: str, keywords: Sequence[str] = ("cozy", "Chinese")
) -> DataFrame:
    """Score every restaurant for each keyword by case-insensitive TF-IDF and flag the best match."""
    documents = build_descriptions(load(spark, data_dir, "restaurants"))
    terms = {keyword: keyword.lower() for keyword in keywords}
    scores = (
        term_weights(
            documents,
            compute_term_idf(documents, sorted(set(terms.values()))),
            keep_absent=True,
        )
        .join(
            F.broadcast(
                create_local_df(spark, terms.items(), "keyword string, term string")
            ),
            "term",
        )
        .selectExpr(
            "keyword", "id AS restaurant_name", "n_occurrences", "n_tokens", "weight"
        )
    )
    best_matches = first_per_group(
        scores, ["keyword"], [round_for_ranking("weight").desc(), "restaurant_name"]
    )
    best_by_keyword = F.broadcast(
        best_matches.selectExpr("keyword", "restaurant_name AS best")
    )
    return scores.join(best_by_keyword, "keyword").selectExpr(
        *scores.columns, "restaurant_name = best AS is_best"
    )


@job
def similar_description_pairs(
    spark: SparkSession, data_dir: str, min_similarity: float = 0.5
) -> DataFrame:
    """Find all restaurant pairs whose token sets have a Jaccard similarity of at least `min_similarity`."""
    pairs = similar_set_pairs(
        build_descriptions(load(spark, data_dir, "restaurants")), min_similarity
    )
    renamed_df = pairs.withColumnsRenamed({"left": "left_name", "right": "right_name"})
    return renamed_df.withColumn("distance", F.expr("1 - n_shared / n_either"))


@job
def approx_description_neighbors(
    spark: SparkSession, data_dir: str, k: int = 10, encoder: TextEncoder | None = None
) -> DataFrame:
    """Find each restaurant's approximate nearest neighbors by embedding, for catalogues too large for exact search."""
    vectors = embedding_vectors(
        load(spark, data_dir, "restaurants"),
        resolve_text_encoder(spark, data_dir, encoder),
    )
    neighbors = approximate_nearest_vectors(vectors, k)
    return neighbors.selectExpr(
        "id AS restaurant_name", "rank_no", "neighbor AS neighbor_name", "distance"
    )
