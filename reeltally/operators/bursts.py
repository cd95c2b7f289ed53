"""Detect sudden spikes in a movie's rating volume."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    date_from_unix_date,
    floor,
    min_by,
    row_number,
    try_divide,
    zeroifnull,
)

from reeltally.functions.ratings import is_valid_user_id, rating_or_zero
from reeltally.functions.times import SECONDS_PER_DAY, is_plausible_time
from reeltally.operators.skew import skew_join
from reeltally.sources.scratch import materialize


def detect_rating_bursts(
    movies: DataFrame,
    ratings: DataFrame,
    min_watches: int = 5,
    spike_factor: float = 5,
    lookback_days: int = 28,
) -> DataFrame:
    """Return one row per burst: a run of consecutive UTC days on which a movie's watches spike.

    A spike day has at least ``min_watches`` watches and exceeds ``spike_factor`` times the daily
    mean over the preceding ``lookback_days``. Each burst reports its watches, viewers and mean
    rating, plus the lookback window's watches and mean rating. Implausible timestamps are excluded.

    Windows run on daily aggregates per movie, and only spike days are joined to count viewers.
    """
    epoch_day = floor(col("rated_at") / SECONDS_PER_DAY)
    valid_ratings = ratings.filter(is_valid_user_id() & is_plausible_time()).withColumn(
        "day", epoch_day
    )
    movie_window = Window.partitionBy("movie_id").orderBy("day")
    lookback_window = movie_window.rangeBetween(-lookback_days, -1)
    watches = col("watches")
    spikes = materialize(
        valid_ratings.groupBy("movie_id", "day")
        .agg(count("*").alias("watches"), F.sum(rating_or_zero()).alias("stars"))
        .join(movies, "movie_id", "left_semi")
        .withColumn("prior_watches", zeroifnull(F.sum(watches).over(lookback_window)))
        .withColumn(
            "prior_rating",
            try_divide(F.sum("stars").over(lookback_window), "prior_watches"),
        )
        .filter(
            (watches >= min_watches)
            & (watches * lookback_days > spike_factor * col("prior_watches"))
        )
        # Gaps and islands: day minus row number is constant across consecutive days.
        .withColumn("burst", col("day") - row_number().over(movie_window))
    )
    viewer_counts = (
        skew_join(valid_ratings, spikes, ["movie_id", "day"])
        .groupBy("movie_id", "burst")
        .agg(count_distinct("user_id").alias("viewers"))
    )
    bursts = spikes.groupBy("movie_id", "burst").agg(
        _format_epoch_day(F.min("day")).alias("first_day"),
        _format_epoch_day(F.max("day")).alias("last_day"),
        F.sum(watches).alias("watches"),
        (F.sum("stars") / F.sum(watches)).alias("mean_rating"),
        min_by("prior_watches", "day").alias("prior_watches"),
        min_by("prior_rating", "day").alias("prior_rating"),
    )
    return bursts.join(viewer_counts, ["movie_id", "burst"]).select(
        *("movie_id", "first_day", "last_day", "watches", "viewers"),
        *("mean_rating", "prior_watches", "prior_rating"),
    )


def _format_epoch_day(epoch_day: Column) -> Column:
    return date_from_unix_date(epoch_day.cast("int")).cast("string")
