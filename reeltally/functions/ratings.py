"""Column expressions for ratings and rating aggregates."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    call_function,
    coalesce,
    col,
    concat,
    lit,
    log10,
    repeat,
    rint,
    sort_array,
    struct,
    substr,
    transform,
    when,
)

MIN_RATING = 0.5
MAX_RATING = 5.0

_UNITS_PER_STAR = 1e6


def is_valid_user_id(user_id_col: str = "user_id") -> Column:
    """Return whether the user id is positive. Other ids mean "no user"; null returns null."""
    return col(user_id_col) > 0


def rating_or_zero(rating: Column | str = "rating") -> Column:
    """Return the rating, replacing null with 0."""
    return coalesce(rating, lit(0.0))


def is_rating_in_range(rating_col: str = "rating") -> Column:
    """Return whether the rating is between 0.5 and 5.0, inclusive."""
    return col(rating_col).between(MIN_RATING, MAX_RATING)


def is_half_star(rating_col: str = "rating") -> Column:
    """Return whether the rating is one of 0.5, 1.0, ... 5.0."""
    return is_rating_in_range(rating_col) & (col(rating_col) % 0.5 == 0)


def recency_sort_key(
    rated_at_col: str = "rated_at", rating_col: str = "rating"
) -> Column:
    """Build a struct that sorts a user's ratings of a movie by time, then value, nulls first."""
    return struct(col(rated_at_col).alias("rated_at"), col(rating_col).alias("rating"))


def split_fixed_point_rating(rating: Column | str = "rating") -> tuple[Column, Column]:
    """Split a rating into fixed-point units and a decimal fallback, treating null as 0.

    A unit is one millionth of a star. Ratings that need more precision use the decimal instead.
    Both sum exactly in any order, so a mean on a rounding boundary does not depend on partitioning.
    Using only decimals would also be exact, but several times more expensive.
    """
    stars = rating_or_zero(rating)
    units = rint(stars * _UNITS_PER_STAR)
    decimal_fallback = when(
        units / _UNITS_PER_STAR != stars, stars.try_cast("decimal(28, 18)")
    )
    return when(decimal_fallback.isNull(), units).otherwise(0.0), decimal_fallback


def rounded_mean(unit_sum: Column, decimal_sum: Column, count: Column) -> Column:
    """Compute the mean rating from the sums of the ``split_fixed_point_rating`` columns.

    The result is rounded to one decimal place, with ties rounded away from zero.
    """
    total = (unit_sum / _UNITS_PER_STAR).try_cast(
        "decimal(21, 6)"
    ) + decimal_sum.try_cast("decimal(33, 18)")
    tenths = call_function(
        "div", call_function("div", F.abs(total) * 20, count) + 1, lit(2)
    )
    decimal_mean = when(
        decimal_sum.isNotNull(), when(total < 0, -tenths).otherwise(tenths) / 10
    )
    mean = coalesce(decimal_mean, F.round(unit_sum / (count * _UNITS_PER_STAR), 1))
    return when(count > 0, mean).otherwise(0.0)


def popularity_score(
    watches_col: str = "watches", avg_rating_col: str = "avg_rating"
) -> Column:
    """Return the mean rating times log10 of the watch count, or null if there are no watches."""
    return when(
        col(watches_col) > 0, F.round(col(avg_rating_col) * log10(watches_col), 6)
    )


def format_viewer_ids(viewer_counts: Column) -> Column:
    """Expand an array of (user_id, times) structs into ascending, comma-separated user ids."""
    ids = transform(
        sort_array(viewer_counts),
        lambda entry: repeat(
            concat(lit(","), entry["user_id"]), entry["times"].cast("int")
        ),
    )
    return substr(array_join(ids, ""), lit(2))
