"""Audience reports by movie, genre, release year and month."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    array_append,
    avg,
    bit_get,
    bit_or,
    coalesce,
    col,
    count,
    explode,
    lag,
    lit,
    sequence,
    when,
    zeroifnull,
)

from reeltally.functions.bits import WORD_BITS, bit_to_slot, slot_to_word_and_mask
from reeltally.functions.catalog import distinct_genres
from reeltally.functions.ratings import is_valid_user_id, rating_or_zero
from reeltally.functions.times import is_plausible_time, month_label, utc_month
from reeltally.operators.catalog import with_popularity_score, with_year
from reeltally.operators.ordering import add_row_number, top_per_group
from reeltally.operators.recommend import ranking_order
from reeltally.operators.skew import (
    repartition_with_salt,
    estimate_skew,
    salted_join,
    skew_join,
)
from reeltally.operators.watches import latest_ratings
from reeltally.sources.scratch import materialize

ANY_GENRE = "*"
ANY_YEAR = -1


def _genres_and_total() -> Column:
    """Return a movie's distinct genres, followed by a null that marks the total over all movies."""
    return array_append(coalesce(distinct_genres(), array()), lit(None).cast("string"))


def movie_audience(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """Return each movie's distinct viewer count and the mean of its viewers' latest ratings."""
    audience = (
        latest_ratings(ratings)
        .groupBy("movie_id")
        .agg(
            F.sum("times_rated").alias("watches"),
            count("*").alias("viewers"),
            F.max("times_rated").alias("most_by_one_user"),
            avg(rating_or_zero()).alias("viewer_rating"),
        )
    )
    return movies.select("movie_id").join(audience, "movie_id", "left").fillna(0)


def top_movies_per_genre(stats: DataFrame, top_n: int = 20) -> DataFrame:
    """Return the ``top_n`` watched movies in each genre, ranked by popularity score."""
    scored_movies = with_popularity_score(stats.filter(col("watches") > 0)).withColumn(
        "genre", explode(distinct_genres())
    )
    return top_per_group(scored_movies, ranking_order(), ["genre"], top_n).select(
        "genre", "position", "movie_id", "title", "avg_rating", "watches", "score"
    )


def _with_any_year(df: DataFrame) -> DataFrame:
    return df.withColumn("year", explode(array("year", lit(ANY_YEAR))))


def _viewers_by_genre_and_year(
    movie_genres: DataFrame, ratings: DataFrame
) -> DataFrame:
    """Count distinct ``viewers`` per genre and year, given (movie_id, year, genre) rows.

    Genres are encoded as bitmasks, so a user is shuffled once per year, not per year and genre.
    """
    genre_indices = add_row_number(
        movie_genres.select("genre").distinct(), ["genre"], name="slot"
    )
    genre_masks = genre_indices.select(
        col("genre").alias("name"), *slot_to_word_and_mask()
    )
    movie_masks = materialize(
        movie_genres.join(genre_masks, col("genre").eqNullSafe(col("name")))
        .groupBy("movie_id", "year", "word")
        .agg(bit_or("taken").alias("taken"))
    )
    return (
        _with_any_year(skew_join(ratings, movie_masks, "movie_id"))
        .groupBy("user_id", "year", "word")
        .agg(bit_or("taken").alias("taken"))
        .groupBy("year", "word", "taken")
        .count()
        .withColumn("bit", explode(sequence(lit(0), lit(WORD_BITS - 1))))
        .filter(bit_get("taken", "bit") == 1)
        .groupBy("year", bit_to_slot(col("bit")).alias("slot"))
        .agg(F.sum("count").alias("viewers"))
        .join(genre_indices, "slot")
        .drop("slot")
    )


def genre_year_summary(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """Summarize movies, watches, distinct viewers and mean rating by genre and year.

    All subtotals are included. ``level`` identifies each row's grouping set; a rolled-up genre is
    shown as ``*`` and a rolled-up year as -1.
    """
    genre = explode(_genres_and_total()).alias("genre")
    movie_genres = with_year(movies).select("movie_id", "year", genre)
    valid_ratings = ratings.filter(is_valid_user_id())

    # Sums are rolled up from one row per movie. Only the distinct viewer count needs raw ratings.
    per_movie = valid_ratings.groupBy("movie_id").agg(
        count("*").alias("watches"), F.sum(rating_or_zero()).alias("stars")
    )
    movie_totals = _with_any_year(movie_genres.join(per_movie, "movie_id", "left"))
    viewer_counts = _viewers_by_genre_and_year(movie_genres, valid_ratings)
    has_genre = col("genre").isNotNull()
    has_year = col("year") != ANY_YEAR
    level = (
        when(has_genre & has_year, "genre_year")
        .when(has_genre, "genre")
        .when(has_year, "year")
        .otherwise("all")
    )
    return (
        movie_totals.unionByName(viewer_counts, allowMissingColumns=True)
        .groupBy(
            level.alias("level"),
            coalesce("genre", lit(ANY_GENRE)).alias("genre"),
            "year",
        )
        .agg(
            count("movie_id").alias("movie_count"),
            zeroifnull(F.sum("watches")).alias("watches"),
            zeroifnull(F.sum("viewers")).alias("viewers"),
            (F.sum("stars") / F.sum("watches")).alias("mean_rating"),
        )
    )


def monthly_genre_trends(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """Report audience, watch ``share`` and month-over-month ``change`` per genre and UTC month."""
    valid_ratings = ratings.filter(is_valid_user_id() & is_plausible_time()).select(
        "user_id", "movie_id", "rating", utc_month().alias("month")
    )
    catalog = movies.select("movie_id", "genres")
    skew = estimate_skew(valid_ratings, "user_id", "movie_id")
    watched = salted_join(
        valid_ratings, catalog, ["movie_id"], skew.hot["movie_id"], tasks=skew.tasks
    )
    monthly_stats = (
        repartition_with_salt(watched, "user_id", skew)
        .withColumn("genre", explode(_genres_and_total()))
        .groupBy("genre", "month", "user_id")
        .agg(count("*").alias("times"), F.sum(rating_or_zero()).alias("stars"))
        .groupBy("genre", "month")
        .agg(
            F.sum("times").alias("watches"),
            count("*").alias("viewers"),
            (F.sum("stars") / F.sum("times")).alias("mean_rating"),
        )
    )
    total_watches = F.max("watches").over(Window.partitionBy("month"))
    genre_window = Window.partitionBy("genre").orderBy("month")
    is_consecutive = lag("month").over(genre_window) == add_months("month", -1)
    previous_watches = when(
        is_consecutive, lag("watches").over(genre_window)
    ).otherwise(0)
    return (
        monthly_stats.withColumn("share", col("watches") / total_watches)
        .filter(col("genre").isNotNull())
        .withColumn("change", col("watches") - previous_watches)
        .withColumn("month", month_label("month"))
    )
