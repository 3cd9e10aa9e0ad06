"""DuckDB reference queries for the restaurant jobs. Tests compare each job's output with its query's result.

Nearest neighbours are computed by brute force, so these queries are only suitable for small test tables.
"""

from tabulark.plans.restaurants.ingest import (
    PERSON_CATEGORICAL_COLUMNS,
    PERSON_NUMERIC_COLUMNS,
)
from tabulark.plans.transactions.sql import auto_histograms_sql

SHRUNK_SCORES_CTE = """
scores AS (
    SELECT restaurant_name, count(rating) AS n_ratings, avg(rating) AS mean_rating
    FROM reviews WHERE restaurant_name IS NOT NULL GROUP BY ALL
),
shrunk AS (
    SELECT restaurant_name, n_ratings, mean_rating, trust * mean_rating + (1 - trust) * overall AS shrunk_rating
    FROM (
        SELECT *, least(1, n_ratings / avg(n_ratings) OVER ()) AS trust, avg(mean_rating) OVER () AS overall FROM scores
    )
    WHERE n_ratings > 0
)"""

_TERMS_CTE = r"""
documents AS (
    SELECT restaurant_name AS id,
           regexp_extract_all(lower(concat_ws(' ', brief_description, cuisine)), '[\p{L}\p{N}_]+') AS tokens
    FROM restaurants
),
words AS (SELECT id, len(tokens) AS n_tokens, unnest(tokens) AS term FROM documents),
terms AS (
    SELECT term, (row_number() OVER (ORDER BY count(*) DESC, term))::INT AS rank_no, count(*) AS n_occurrences,
           count(DISTINCT id) AS n_restaurants
    FROM words GROUP BY term
),
weights AS (
    SELECT id, term, rank_no, count(*)::INT AS n_occurrences,
           count(*) / n_tokens * ln((SELECT count(*) FROM documents) / n_restaurants) AS weight
    FROM words JOIN terms USING (term) GROUP BY id, term, rank_no, n_tokens, n_restaurants
),
word_overlaps AS (
    SELECT a.id, b.id AS neighbor, len(list_intersect(a.tokens, b.tokens))::INT AS n_shared,
           len(list_distinct(a.tokens || b.tokens))::INT AS n_either
    FROM documents a JOIN documents b ON a.id <> b.id
)"""

_PLACE_VECTORS_CTE = """
located AS (SELECT * FROM restaurants WHERE latitude + longitude + average_cost IS NOT NULL),
place_vectors AS (
    SELECT restaurant_name AS id,
           [latitude, longitude, average_cost]
           || [(level IS NOT DISTINCT FROM cuisine)::DOUBLE FOR level IN cuisines]
           || [(level IS NOT DISTINCT FROM open_after_8pm)::DOUBLE FOR level IN openings] AS vector
    FROM (
        SELECT *, list_sort(list_distinct(list(cuisine) OVER ())) AS cuisines,
               list_sort(list_distinct(list(open_after_8pm) OVER ())) AS openings
        FROM located
    )
)"""

_TFIDF_VECTORS_CTE = """
tfidf_vectors AS (
    SELECT id, list(coalesce(weight, 0) ORDER BY rank_no) AS vector
    FROM (SELECT id, unnest(range(1, 101)) AS rank_no FROM documents) LEFT JOIN weights USING (id, rank_no) GROUP BY id
)"""

_EMBEDDINGS_CTE = """
components AS (
    SELECT id, dimension, coalesce(sum(embedding[dimension]::DOUBLE), 0) AS total, count(embedding) AS n_known_tokens
    FROM (
        SELECT id, embedding, unnest(range(1, 33)) AS dimension
        FROM (SELECT id, unnest(tokens || [NULL]) AS token FROM documents) LEFT JOIN word_vectors USING (token)
    )
    GROUP BY ALL
),
embeddings AS (
    SELECT id, n_known_tokens::INT AS n_known_tokens,
           list(if(length = 0, 0, total / length) ORDER BY dimension) AS vector
    FROM (SELECT *, sqrt(sum(total * total) OVER (PARTITION BY id)) AS length FROM components) GROUP BY ALL
)"""

_FAVOURITES_CTE = """
favourites AS (
    SELECT reviewer_name, restaurant_name AS favourite, rating AS top_rating
    FROM reviews WHERE COLUMNS(['reviewer_name', 'restaurant_name', 'rating']) IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY reviewer_name ORDER BY rating DESC, review_id) = 1
),
targets AS (
    SELECT DISTINCT reviewer_name, favourite, restaurant_name
    FROM reviews JOIN favourites USING (reviewer_name) WHERE restaurant_name <> favourite
)"""

_DEMOGRAPHIC_COLUMNS = (*PERSON_NUMERIC_COLUMNS, *PERSON_CATEGORICAL_COLUMNS)
_DEMOGRAPHIC_FEATURES_SQL = " UNION ALL ".join(
    (
        f"SELECT review_id, {position} AS position, '' AS level, {name}::DOUBLE AS value FROM first_answers"
        if name in PERSON_NUMERIC_COLUMNS
        else f"""SELECT review_id, {position}, level, ({name} = level)::DOUBLE
             FROM (SELECT *, unnest((SELECT list(DISTINCT {name}) FROM first_answers)) AS level FROM first_answers)"""
    )
    for position, name in enumerate(_DEMOGRAPHIC_COLUMNS)
)
_PROFILES_CTE = f"""
first_answers AS (
    SELECT * REPLACE (if(marital_status = 'SIngle', 'Single', marital_status) AS marital_status)
    FROM reviews WHERE COLUMNS({["reviewer_name", *_DEMOGRAPHIC_COLUMNS]}) IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY reviewer_name, birth_year ORDER BY review_id) = 1
),
standard_answers AS (
    SELECT *, coalesce((value - avg(value) OVER feature) / nullif(stddev_pop(value) OVER feature, 0), 0) AS standard
    FROM ({_DEMOGRAPHIC_FEATURES_SQL}) WINDOW feature AS (PARTITION BY position, level)
),
profiles AS (
    SELECT struct_pack(reviewer_name, birth_year) AS id, review_id, list(standard ORDER BY position, level) AS vector
    FROM first_answers JOIN standard_answers USING (review_id) GROUP BY ALL
)"""

_DISTANCE_EXPRESSIONS = {
    "euclidean": "list_distance(a.vector, b.vector)",
    "cosine": """coalesce(1 - list_dot_product(a.vector, b.vector)
        / nullif(sqrt(list_dot_product(a.vector, a.vector) * list_dot_product(b.vector, b.vector)), 0), 1)""",
}


def _rank_neighbors_sql(pairs_sql: str, k: int) -> str:
    return f"""
    SELECT metric, id, neighbor, abs(round(exact, 9)) AS distance,
           (row_number() OVER (PARTITION BY metric, id ORDER BY distance, neighbor))::INT AS rank_no
    FROM ({pairs_sql}) QUALIFY rank_no <= {k}"""


def _nearest_neighbors_sql(vectors_table: str, k: int, *metrics: str) -> str:
    pair_queries = (
        f"""SELECT '{metric}' AS metric, a.id, b.id AS neighbor, {_DISTANCE_EXPRESSIONS[metric]} AS exact
            FROM {vectors_table} a JOIN {vectors_table} b ON a.id <> b.id"""
        for metric in metrics
    )
    return _rank_neighbors_sql(" UNION ALL ".join(pair_queries), k)


def _recommendations(neighbors_sql: str, *extra_columns: str) -> str:
    return f"""
    SELECT {", ".join(["reviewer_name", *extra_columns])}, rank_no, favourite, neighbor AS restaurant_name, distance
    FROM favourites JOIN ({neighbors_sql}) ON favourite = id"""


_JACCARD_NEIGHBORS_SQL = _rank_neighbors_sql(
    """SELECT 'jaccard' AS metric, id, neighbor, if(n_either = 0, 0, 1 - n_shared / n_either) AS exact
       FROM word_overlaps""",
    10,
)

ATTRIBUTE_SHARES = """
WITH answers AS (
    SELECT if(marital_status = 'SIngle', 'Single', marital_status) AS marital_status, has_children, amount_spent,
           transport_mode, student, floor(COLUMNS(['birth_year', 'weight_lb', 'height_in']))::BIGINT::TEXT
    FROM reviews
),
cells AS (
    FROM answers UNPIVOT (category FOR attribute IN (COLUMNS(*)))
    UNION ALL SELECT 'cuisine', cuisine FROM restaurants WHERE cuisine IS NOT NULL
)
SELECT attribute, category, count(*) AS n_rows, count(*) / sum(count(*)) OVER (PARTITION BY attribute) AS share
FROM cells GROUP BY attribute, category
"""

ANSWER_HISTOGRAMS = auto_histograms_sql(
    f"FROM (SELECT COLUMNS({list(PERSON_NUMERIC_COLUMNS)})::DOUBLE FROM reviews) UNPIVOT (amount FOR series IN (COLUMNS(*)))",
    "series",
)

NAME_MATCHES = f"""
WITH {_PROFILES_CTE}
SELECT search_text, reviewer_name, birth_year, review_id AS first_review_id
FROM (SELECT *, unnest(['Ba', 'ra Z', 'ë']) AS search_text FROM first_answers)
WHERE contains(reviewer_name, search_text)
"""

CATALOGUE_SCORES = f"""
WITH {SHRUNK_SCORES_CTE}
SELECT restaurant_name, restaurants.restaurant_name IS NOT NULL AS in_catalogue, cuisine, average_cost, n_ratings,
       mean_rating, coalesce(round(mean_rating, 9) = max(round(mean_rating, 9)) OVER (), false) AS is_best_rated,
       coalesce(n_ratings = max(n_ratings) OVER (), false) AS is_most_rated
FROM scores FULL JOIN restaurants USING (restaurant_name)
"""

SCORE_CHANGES = f"WITH {SHRUNK_SCORES_CTE} SELECT *, shrunk_rating - mean_rating AS score_change FROM shrunk"

SCORE_HISTOGRAMS = auto_histograms_sql(
    f"""SELECT series, round(score, 9) AS amount
    FROM ({SCORE_CHANGES}) UNPIVOT (score FOR series IN (mean_rating, shrunk_rating, score_change))""",
    "series",
)

LARGEST_SCORE_CHANGES = f"""
WITH {SHRUNK_SCORES_CTE}
SELECT if(score_change > 0, 'up', 'down') AS direction,
       (row_number() OVER (PARTITION BY direction ORDER BY abs(score_change) DESC, restaurant_name))::INT AS rank_no, *
FROM (SELECT *, round(shrunk_rating - mean_rating, 9) AS score_change FROM shrunk)
WHERE score_change <> 0 QUALIFY rank_no <= 5
"""

BEST_PER_CUISINE = f"""
WITH {SHRUNK_SCORES_CTE}
SELECT cuisine, basis, restaurant_name, score, n_ratings
FROM (FROM shrunk UNPIVOT (score FOR basis IN (mean_rating AS 'raw', shrunk_rating AS 'shrunk')))
JOIN restaurants USING (restaurant_name) WHERE cuisine IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY cuisine, basis ORDER BY round(score, 9) DESC, restaurant_name) = 1
"""

FAVOURITE_RESTAURANTS = f"""
WITH {_FAVOURITES_CTE}
SELECT reviewer_name, count(*) AS n_reviews, favourite, top_rating,
       count(DISTINCT restaurant_name) - 1 AS n_other_restaurants
FROM reviews JOIN favourites USING (reviewer_name) GROUP BY ALL HAVING n_reviews >= 2
"""

PLACE_FEATURES = f"WITH {_PLACE_VECTORS_CTE} SELECT id AS restaurant_name, vector AS features FROM place_vectors"

FREQUENT_TERMS = f"WITH {_TERMS_CTE} SELECT * FROM terms WHERE rank_no <= 100"

TERM_WEIGHTS = f"""
WITH {_TERMS_CTE}
SELECT id AS restaurant_name, term, n_occurrences, weight FROM weights WHERE rank_no <= 100
"""

KEYWORD_WEIGHTS = f"""
WITH {_TERMS_CTE}
SELECT keyword, id AS restaurant_name, coalesce(n_occurrences, 0) AS n_occurrences, len(tokens)::INT AS n_tokens,
       coalesce(weight, 0) AS weight,
       row_number() OVER (PARTITION BY keyword ORDER BY round(coalesce(weight, 0), 9) DESC, id) = 1 AS is_best
FROM (SELECT *, lower(keyword) AS term FROM (SELECT *, unnest(['cozy', 'Chinese']) AS keyword FROM documents))
LEFT JOIN weights USING (id, term)
"""

SIMILAR_DESCRIPTIONS = f"""
WITH {_TERMS_CTE}
SELECT id AS left_name, neighbor AS right_name, n_shared, n_either, 1 - n_shared / n_either AS distance
FROM word_overlaps WHERE id < neighbor AND n_shared > 0 AND 2 * n_shared >= n_either
"""

REVIEW_EMBEDDINGS = rf"""
WITH documents AS (
    SELECT review_id AS id, regexp_extract_all(lower(review_text), '[\p{{L}}\p{{N}}_]+') AS tokens
    FROM reviews WHERE review_text IS NOT NULL
), {_EMBEDDINGS_CTE}
SELECT id AS review_id, n_known_tokens, vector AS embedding FROM embeddings
"""

PLACE_RECOMMENDATIONS = f"""
WITH {_FAVOURITES_CTE}, {_PLACE_VECTORS_CTE}
{_recommendations(_nearest_neighbors_sql("place_vectors", 5, *_DISTANCE_EXPRESSIONS), "metric")}
"""

JACCARD_RECOMMENDATIONS = (
    f"WITH {_FAVOURITES_CTE}, {_TERMS_CTE} {_recommendations(_JACCARD_NEIGHBORS_SQL)}"
)

TFIDF_RECOMMENDATIONS = f"""
WITH {_FAVOURITES_CTE}, {_TERMS_CTE}, {_TFIDF_VECTORS_CTE}
{_recommendations(_nearest_neighbors_sql("tfidf_vectors", 10, *_DISTANCE_EXPRESSIONS), "metric")}
"""

EMBEDDING_RECOMMENDATIONS = f"""
WITH {_FAVOURITES_CTE}, {_TERMS_CTE}, {_EMBEDDINGS_CTE}
{_recommendations(_nearest_neighbors_sql("embeddings", 10, "euclidean"))}
"""

CONTENT_HIT_RATES = f"""
WITH {_FAVOURITES_CTE}, {_TERMS_CTE}, {_TFIDF_VECTORS_CTE}, {_EMBEDDINGS_CTE},
offers AS (
    SELECT 'jaccard' AS method, id AS favourite, neighbor AS restaurant_name, rank_no FROM ({_JACCARD_NEIGHBORS_SQL})
    UNION ALL SELECT 'tfidf', id, neighbor, rank_no FROM ({_nearest_neighbors_sql("tfidf_vectors", 10, "euclidean")})
    UNION ALL SELECT 'embedding', id, neighbor, rank_no FROM ({_nearest_neighbors_sql("embeddings", 10, "euclidean")})
),
diners AS (
    SELECT method, reviewer_name, count(rank_no) AS n_hits, count(*) AS n_targets
    FROM (SELECT *, unnest(['jaccard', 'tfidf', 'embedding']) AS method FROM targets)
    LEFT JOIN offers USING (method, favourite, restaurant_name) GROUP BY ALL
)
SELECT method, count(*) AS n_reviewers, sum(n_hits)::BIGINT AS n_hits, avg(diners.n_hits / n_targets) AS hit_rate
FROM diners GROUP BY method
"""

PERSON_PROFILES = f"""
WITH {_PROFILES_CTE}
SELECT id.reviewer_name, id.birth_year, review_id, vector AS features FROM profiles
"""

DEMOGRAPHIC_RECOMMENDATIONS = f"""
WITH {_PROFILES_CTE},
best AS (
    SELECT struct_pack(reviewer_name, birth_year) AS neighbor, restaurant_name
    FROM reviews WHERE rating IS NOT NULL AND restaurant_name IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY reviewer_name, birth_year ORDER BY rating DESC, review_id) = 1
)
SELECT id.reviewer_name, id.birth_year, rank_no, neighbor.reviewer_name AS neighbor_name,
       neighbor.birth_year AS neighbor_birth_year, distance, restaurant_name
FROM ({_nearest_neighbors_sql("profiles", 5, "euclidean")}) LEFT JOIN best USING (neighbor)
"""

RATING_CELLS = """
WITH regulars AS (
    FROM reviews
    WHERE COLUMNS(['reviewer_name', 'birth_year', 'marital_status', 'has_children', 'weight_lb', 'height_in']) NOT NULL
    QUALIFY count(*) OVER (PARTITION BY reviewer_name, birth_year) >= 4
)
SELECT reviewer_name, birth_year, restaurant_name, count(*) AS n_ratings, avg(rating) AS mean_rating
FROM regulars WHERE restaurant_name IS NOT NULL AND rating IS NOT NULL GROUP BY ALL
"""
