"""Item scores, favourites and hit rates for ratings with the columns `user`, `item`, `rating` and a unique `order`."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabulark.functions.columns import all_not_null, melt
from tabulark.operators.joins import skewed_join
from tabulark.operators.ranking import first_per_group


def item_scores(ratings: DataFrame, item_col: str) -> DataFrame:
    """Compute `n_ratings` (possibly 0) and `mean_rating` for each non-null item. Supports streaming DataFrames."""
    grouped = ratings.where(F.col(item_col).isNotNull()).groupBy(item_col)
    return grouped.agg(
        F.count("rating").alias("n_ratings"), F.avg("rating").alias("mean_rating")
    )


def shrink_scores(scores: DataFrame) -> DataFrame:
    """Drop unrated items and add `shrunk_rating`, the mean rating shrunk towards the mean of all item means.

    An item's own mean is weighted by its rating count relative to the average count, capped at 1. The prior gets
    the remaining weight, so a single high rating does not put an item at the top of a ranking.
    """
    prior = scores.agg(
        F.struct(
            F.avg("n_ratings").alias("n_ratings"), F.avg("mean_rating").alias("rating")
        )
    ).scalar()
    item_mean = F.col("mean_rating")
    prior_mean = F.col("prior.rating")
    item_weight = F.least(F.lit(1.0), F.try_divide("n_ratings", "prior.n_ratings"))
    weighted_mean = item_weight * item_mean + (1 - item_weight) * prior_mean
    shrunk = F.greatest(
        F.least(weighted_mean, F.greatest(item_mean, prior_mean)),
        F.least(item_mean, prior_mean),
    )
    return (
        scores.where("n_ratings > 0")
        .withColumn("prior", prior)
        .withColumn("shrunk_rating", shrunk)
        .drop("prior")
    )


def favourites(ratings: DataFrame) -> DataFrame:
    """Return each user's highest-rated `item` and its `rating`, breaking ties by the lowest `order`."""
    valid_df = ratings.where(all_not_null(["user", "item", "rating"]))
    return first_per_group(valid_df, ["user"], [F.desc("rating"), "order"]).select(
        "user", "item", "rating"
    )


def get_non_favourite_items(
    ratings: DataFrame, favourite_items: DataFrame
) -> DataFrame:
    """Return evaluation targets: the distinct non-favourite items, rated or not, of each user who has a favourite."""
    interactions = (
        ratings.where(all_not_null(["user", "item"])).select("user", "item").distinct()
    )
    joined_df = skewed_join(
        interactions,
        favourite_items.select("user", F.col("item").alias("favourite")),
        "user",
    )
    return joined_df.where("item != favourite").drop("favourite")


def hit_rates(
    targets: DataFrame, recommendations: Mapping[str, DataFrame]
) -> DataFrame:
    """Compute `n_users` (users with targets), `n_hits` and `hit_rate` (mean per-user recall) for each `method`.

    All input DataFrames have `user` and `item` columns. A user without recommendations scores 0.
    """
    method_dfs = (
        df.select("user", "item", F.lit(method).alias("method"))
        for method, df in recommendations.items()
    )
    recs_df = (
        reduce(DataFrame.union, method_dfs)
        .groupBy("user", "item")
        .agg(F.collect_set("method").alias("methods"))
    )
    hit_counts = (
        F.count_if(F.array_contains("methods", method)) for method in recommendations
    )
    by_user = targets.join(recs_df, ["user", "item"], "left").groupBy("user")
    user_hits = by_user.agg(
        F.count("*").alias("n_targets"), F.array(*hit_counts).alias("hits")
    )
    total_exprs = (
        f"struct(count(*) n_users, coalesce(sum(hits[{i}]), 0) n_hits, avg(hits[{i}] / n_targets) hit_rate) total_{i}"
        for i in range(len(recommendations))
    )
    by_method = {
        method: F.col(f"total_{i}") for i, method in enumerate(recommendations)
    }
    return (
        user_hits.selectExpr(*total_exprs)
        .select(melt(by_method, "method", "total"))
        .select("method", "total.*")
    )
