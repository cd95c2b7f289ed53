"""The catalog and its per-movie rating statistics."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    desc,
    lit,
    posexplode_outer,
    sort_array,
    struct,
)

from reeltally.functions.catalog import normalize_tag, split_genres, extract_year
from reeltally.functions.ratings import (
    is_valid_user_id,
    popularity_score,
    split_fixed_point_rating,
    rounded_mean,
)
from reeltally.operators.ordering import top_per_group
from reeltally.operators.skew import bounded_join

CATALOG_COLUMNS = ("movie_id", "title", "genres", "year")
STATS_COLUMNS = (*CATALOG_COLUMNS, "avg_rating", "watches")


def with_year(movies: DataFrame) -> DataFrame:
    """Add the release ``year`` parsed from the title, or 0 if missing."""
    return movies.withColumn("year", extract_year())


def with_popularity_score(stats: DataFrame) -> DataFrame:
    """Add the popularity ``score`` used to rank recommendations and charts."""
    return stats.withColumn("score", popularity_score())


def parse_catalog(movies: DataFrame) -> DataFrame:
    """Explode to one row per movie and genre, with a 1-based position (0 if genres is null)."""
    exploded_genres = posexplode_outer(split_genres()).alias("position", "genre")
    return (
        with_year(movies)
        .select("movie_id", "title", "year", exploded_genres)
        .withColumn("position", coalesce(col("position") + 1, lit(0)))
    )


def movie_reviews(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """Left join movies to their ratings, filling null numeric rating columns with 0.

    Implemented as an inner join plus an anti join, because Spark can neither broadcast the
    preserved side of an outer join nor split a hot key on the other side. The ratings are sized
    eagerly to bound the input to each task.
    """
    catalog = with_year(movies)
    rated = bounded_join(ratings, catalog, "movie_id")
    unrated = catalog.join(
        ratings.select("movie_id").distinct(), "movie_id", "left_anti"
    )
    numeric_columns = ["user_id", "rating", "rated_at"]
    return (
        rated.unionByName(unrated, allowMissingColumns=True)
        .select(*CATALOG_COLUMNS, *numeric_columns)
        .fillna(0, numeric_columns)
    )


def compute_rating_totals(ratings: DataFrame) -> DataFrame:
    """Compute per-movie rating sums, row counts and watch counts, all additive across batches."""
    rating_units, fine_stars = split_fixed_point_rating()
    return (
        ratings.filter(col("movie_id").isNotNull())
        .groupBy("movie_id")
        .agg(
            F.sum(rating_units).alias("rating_units"),
            F.sum(fine_stars).alias("fine_stars"),
            count("*").alias("rating_rows"),
            count_if(is_valid_user_id()).alias("watches"),
        )
    )


def stats_from_totals(movies: DataFrame, totals: DataFrame) -> DataFrame:
    """Build the ``stats`` DataFrame from the output of ``compute_rating_totals``."""
    avg_rating = rounded_mean(
        col("rating_units"), col("fine_stars"), col("rating_rows")
    )
    return (
        with_year(movies)
        .join(totals, "movie_id", "left")
        .withColumn("avg_rating", avg_rating)
        .select(*STATS_COLUMNS)
        .fillna(0, ["watches"])
    )


def movie_stats(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """Return each movie with its year, mean rating rounded to one decimal, and watch count.

    The mean includes all of a movie's rows, treating null ratings as 0. Only rows with a valid
    user id count as watches. Both metrics are 0 for unrated movies.
    """
    return stats_from_totals(movies, compute_rating_totals(ratings))


def with_movie_details(
    stats: DataFrame, links: DataFrame, tags: DataFrame, top_n: int = 3
) -> DataFrame:
    """Add each movie's external ids, distinct tag count and top tags by number of users."""
    tag_user_counts = (
        tags.select("movie_id", normalize_tag().alias("tag"), "user_id")
        .filter(is_valid_user_id() & (col("tag") != ""))
        .groupBy("movie_id", "tag")
        .agg(count_distinct("user_id").alias("users"))
    )
    tag_counts = tag_user_counts.groupBy("movie_id").agg(count("*").alias("tag_count"))
    sorted_tags = sort_array(collect_list(struct("position", "tag")))["tag"]
    top_tags = (
        top_per_group(tag_user_counts, [desc("users"), "tag"], ["movie_id"], top_n)
        .groupBy("movie_id")
        .agg(array_join(sorted_tags, "|").alias("top_tags"))
    )
    return (
        stats.join(links, "movie_id", "left")
        .join(tag_counts, "movie_id", "left")
        .join(top_tags, "movie_id", "left")
        .fillna({"tag_count": 0, "top_tags": ""})
    )
