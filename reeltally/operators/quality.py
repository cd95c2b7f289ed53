"""Data quality checks for input problems that the other queries silently tolerate."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, struct, when, zeroifnull

from reeltally.functions.catalog import (
    NO_GENRES,
    distinct_genres,
    has_year,
    plain_title,
    split_genres,
)
from reeltally.functions.ratings import is_half_star, is_valid_user_id
from reeltally.operators.skew import skew_join


def _fails(check: Column) -> Column:
    return ~coalesce(check, lit(False))


def _flag_movies(df: DataFrame, flag_name: str) -> DataFrame:
    return df.select("movie_id", lit(True).alias(flag_name))


def flag_invalid_ratings(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """Deduplicate ratings, adding the count as ``copies`` and the first failed check as ``reason``.

    The reason is null for a valid row.
    """
    deduplicated = ratings.groupBy(*ratings.columns).agg(count("*").alias("copies"))
    reason = (
        when(_fails(is_valid_user_id()), "no_user")
        .when(_fails(col("listed")), "unknown_movie")
        .when(_fails(is_half_star()), "bad_rating")
        .when(_fails(col("rated_at") > 0), "bad_time")
    )
    return skew_join(
        deduplicated, _flag_movies(movies, "listed"), "movie_id", "left"
    ).select(*ratings.columns, "copies", reason.alias("reason"))


def duplicate_titles(stats: DataFrame) -> DataFrame:
    """Find duplicate titles, ignoring case and spacing, and map each to its most watched movie."""
    normalized = stats.withColumn("plain_title", plain_title()).filter(
        col("plain_title") != ""
    )
    most_watched_id = F.min(struct(-col("watches"), "movie_id"))["movie_id"]
    duplicates = (
        normalized.groupBy("plain_title")
        .agg(
            count("*").alias("entries"),
            F.sum("watches").alias("total_watches"),
            most_watched_id.alias("main_movie_id"),
        )
        .filter(col("entries") > 1)
    )
    return skew_join(normalized, duplicates, "plain_title").select(
        "movie_id",
        "title",
        "plain_title",
        "entries",
        "watches",
        "total_watches",
        "main_movie_id",
    )


def _summarize_checks(
    table_name: str, counts: DataFrame, **failures: Column
) -> DataFrame:
    """Sum pre-aggregated ``rows`` and failure counts into one report row per check."""
    metrics = {"total": col("rows"), **failures}
    return (
        counts.agg(
            *(
                zeroifnull(F.sum(n.cast("long"))).alias(name)
                for name, n in metrics.items()
            )
        )
        .unpivot("total", list(failures), "check_name", "failed")
        .select(lit(table_name).alias("table_name"), "check_name", "failed", "total")
    )


def _row_count_if(condition: Column) -> Column:
    return when(condition, col("rows"))


def _audit_activity(
    table_name: str, activity: DataFrame, movies: DataFrame
) -> DataFrame:
    deduplicated = activity.groupBy(*activity.columns).agg(count("*").alias("rows"))
    per_movie = deduplicated.groupBy(
        "movie_id", _fails(is_valid_user_id()).alias("no_user")
    ).agg(F.sum("rows").alias("rows"), count("*").alias("distinct_rows"))
    return _summarize_checks(
        table_name,
        per_movie.join(_flag_movies(movies, "listed"), "movie_id", "left"),
        no_user=_row_count_if(col("no_user")),
        unknown_movie=_row_count_if(_fails(col("listed"))),
        repeated_row=col("rows") - col("distinct_rows"),
    )


def _audit_links(links: DataFrame, movies: DataFrame) -> DataFrame:
    per_imdb_id = (
        links.join(_flag_movies(movies, "listed"), "movie_id", "left")
        .groupBy("imdb_id")
        .agg(count("*").alias("rows"), count("listed").alias("listed"))
    )
    return _summarize_checks(
        "movie_links",
        per_imdb_id,
        unknown_movie=col("rows") - col("listed"),
        shared_imdb_id=_row_count_if(col("imdb_id").isNotNull() & (col("rows") > 1)),
    )


def _audit_movies(movies: DataFrame, ratings: DataFrame, links: DataFrame) -> DataFrame:
    flagged = (
        movies.withColumn("rows", lit(1))
        .join(_flag_movies(ratings, "rated").distinct(), "movie_id", "left")
        .join(_flag_movies(links, "linked"), "movie_id", "left")
    )
    return _summarize_checks(
        "movies",
        flagged,
        no_year=~has_year(),
        no_genres=_fails(~col("genres").isin("", NO_GENRES)),
        repeated_genre=split_genres() != distinct_genres(),
        unrated=_fails(col("rated")),
        no_link=_fails(col("linked")),
    )


def integrity_report(
    movies: DataFrame, ratings: DataFrame, tags: DataFrame, links: DataFrame
) -> DataFrame:
    """Report the ``failed`` and ``total`` row counts for each table and check."""
    audits = [
        _audit_movies(movies, ratings, links),
        _audit_activity("ratings", ratings, movies),
        _audit_activity("movie_tags", tags, movies),
        _audit_links(links, movies),
    ]
    return reduce(DataFrame.union, audits)
