"""Mean restaurant ratings, with and without shrinkage. Includes reviewed restaurants missing from the catalogue."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabulark.functions.columns import round_for_ranking, melt
from tabulark.jobs import job
from tabulark.operators.distributions import histograms
from tabulark.operators.quantiles import numeric_series, summarize_exactly
from tabulark.operators.ranking import first_per_group, top_per_group
from tabulark.operators.recommending import item_scores, shrink_scores
from tabulark.runtime import checkpoint, create_local_df
from tabulark.sources.tables import JobOutput, load


@job
def restaurant_scores(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Full outer join mean ratings with the catalogue, and flag the best-rated and most-rated restaurants.

    Writes `restaurant_scores`, and the mean and median of the scores and rating counts as `score_summary`.
    """
    scores = _load_restaurant_scores(spark, data_dir)
    catalogue = load(spark, data_dir, "restaurants").withColumn(
        "in_catalogue", F.lit(True)
    )
    max_values = scores.agg(
        F.struct(
            F.max(round_for_ranking("mean_rating")).alias("mean"),
            F.max("n_ratings").alias("n"),
        )
    ).scalar()
    flagged_scores = (
        scores.join(catalogue, "restaurant_name", "full")
        .withColumn("top", max_values)
        .select(
            "restaurant_name",
            "in_catalogue",
            "cuisine",
            "average_cost",
            "n_ratings",
            "mean_rating",
            (round_for_ranking("mean_rating") == F.col("top.mean")).alias(
                "is_best_rated"
            ),
            (F.col("n_ratings") == F.col("top.n")).alias("is_most_rated"),
        )
        .fillna(False)
    )
    output = JobOutput(spark, output_dir, "restaurant_scores")
    saved_scores = output.write("restaurant_scores", flagged_scores)
    summaries = summarize_exactly(
        numeric_series(saved_scores, ["mean_rating", "n_ratings"]), [0.5]
    )
    rows = (
        (name, summary.n, summary.mean, *summary.quantiles)
        for name, summary in summaries.items()
    )
    output.write(
        "score_summary",
        create_local_df(
            spark, rows, "column_name string, n bigint, mean double, median double"
        ),
    )
    return saved_scores


@job
def shrinkage_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shrink the mean rating of restaurants with few ratings towards the global mean."""
    return shrink_scores(_load_restaurant_scores(spark, data_dir)).withColumn(
        "score_change", F.expr("shrunk_rating - mean_rating")
    )


@job
def shrinkage_top_movers(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """List the restaurants with the `k` largest score increases and the `k` largest decreases after shrinkage."""
    changed_scores = (
        shrinkage_scores(spark, data_dir)
        .withColumn("score_change", round_for_ranking("score_change"))
        .where("score_change != 0")
    )
    with_direction = changed_scores.withColumn(
        "direction", F.expr("if(score_change > 0, 'up', 'down')")
    )
    ranked = top_per_group(
        with_direction,
        ["direction"],
        [F.abs("score_change").desc(), "restaurant_name"],
        k,
    )
    return ranked.select("direction", "rank_no", *changed_scores.columns)


@job
def score_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute histograms of the restaurants' mean ratings, shrunk ratings and the difference between the two."""
    series = {
        name: round_for_ranking(name)
        for name in ("mean_rating", "shrunk_rating", "score_change")
    }
    return histograms(
        numeric_series(checkpoint(shrinkage_scores(spark, data_dir)), series)
    )


@job
def popularity_recommend(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Recommend the best-rated restaurant of every cuisine, by raw and by shrunk rating. Writes `best_per_cuisine`."""
    recommendations = best_per_cuisine(
        shrink_scores(_load_restaurant_scores(spark, data_dir)),
        load(spark, data_dir, "restaurants"),
    )
    return JobOutput(spark, output_dir, "popularity_recommend").write(
        "best_per_cuisine", recommendations
    )


def best_per_cuisine(shrunk_scores: DataFrame, restaurants: DataFrame) -> DataFrame:
    """Return the highest-scoring catalogued restaurant per cuisine and `basis`, breaking ties by ascending name."""
    cuisines = restaurants.where("cuisine IS NOT NULL").select(
        "restaurant_name", "cuisine"
    )
    score_columns = {"raw": F.col("mean_rating"), "shrunk": F.col("shrunk_rating")}
    candidates = shrunk_scores.join(cuisines, "restaurant_name").select(
        "*", melt(score_columns, "basis", "score")
    )
    top_restaurants = first_per_group(
        candidates,
        ["cuisine", "basis"],
        [round_for_ranking("score").desc(), "restaurant_name"],
    )
    return top_restaurants.select(
        "cuisine", "basis", "restaurant_name", "score", "n_ratings"
    )


def _load_restaurant_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return item_scores(load(spark, data_dir, "reviews"), "restaurant_name")
