"""User preference vectors: one feature per genre, holding its rank among the user's favorites."""

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrays_zip,
    coalesce,
    col,
    collect_list,
    explode,
    inline,
    lit,
    map_from_entries,
    map_keys,
    posexplode,
    stddev_samp,
    struct,
    transform,
    try_divide,
    try_element_at,
    zeroifnull,
)

from reeltally.functions.catalog import STANDARD_GENRES
from reeltally.operators.taste import FAVORITE_RANKS, favorite_genres, user_genre_counts
from reeltally.sources.scratch import materialize

NON_FAVORITE_RANK = FAVORITE_RANKS + 1
MAX_DIMENSIONS = 4096


def list_genres(df: DataFrame) -> list[str]:
    """Return the distinct values of ``genre`` in code point order.

    Each genre adds a dimension to every vector, so exceeding ``MAX_DIMENSIONS`` raises an error.
    """
    rows = df.select("genre").distinct().orderBy("genre").head(MAX_DIMENSIONS + 1)
    if len(rows) > MAX_DIMENSIONS:
        raise ValueError(
            f"Found over {MAX_DIMENSIONS} genres; name those that are to get a cell"
        )
    return [row.genre for row in rows]


def genre_array(genres: Sequence[str]) -> Column:
    """Return the genres as an array literal."""
    return lit(list(genres)).cast("array<string>")


def make_genre_column_names(genres: Sequence[str]) -> list[str]:
    """Return a sanitized, unique column name per genre, such as ``g_sci_fi``.

    Colliding names get a numeric suffix, and standard genres take precedence: ``Drama`` becomes
    ``g_drama`` and ``drama`` becomes ``g_drama_2``.
    """
    names: dict[str, str] = {}
    for genre in sorted(genres, key=lambda genre: genre not in STANDARD_GENRES):
        base_name = "g_" + re.sub("[^a-z0-9]+", "_", genre.lower()).strip("_")
        name, suffix = base_name, 1
        while name in names.values():
            suffix += 1
            name = f"{base_name}_{suffix}"
        names[genre] = name
    return [names[genre] for genre in genres]


@dataclass(frozen=True)
class PreferenceVectors:
    """A ``frame`` of user_id and feature array (``cells``), with features ordered by ``genres``."""

    genres: list[str]
    frame: DataFrame

    def as_columns(self) -> DataFrame:
        """Return the vectors in wide format, with one column per genre."""
        columns = (
            col("cells")[i].alias(name)
            for i, name in enumerate(make_genre_column_names(self.genres))
        )
        return self.frame.select("user_id", *columns)

    def deviations(self) -> list[float]:
        """Return each feature's sample standard deviation across users, or 0 for a single user."""
        features = self.frame.select(posexplode("cells").alias("index", "cell"))
        stddevs = dict(features.groupBy("index").agg(stddev_samp("cell")).collect())
        return [stddevs.get(index) or 0.0 for index in range(len(self.genres))]

    def standardized(self) -> DataFrame:
        """Return the raw ``cell`` and its unit-variance ``value`` for each user and genre.

        Values are not mean-centered. Features with zero variance are set to 0.
        """
        genres = genre_array(self.genres).alias("genre")
        stddevs = lit(self.deviations()).cast("array<double>").alias("deviation")
        features = inline(arrays_zip(genres, col("cells").alias("cell"), stddevs))
        scaled = zeroifnull(try_divide("cell", "deviation"))
        return (
            self.frame.select("user_id", features)
            .withColumn("value", scaled)
            .drop("deviation")
        )


def taste_vectors(
    favorites: DataFrame,
    genres: Sequence[str] | None = None,
    fill_value: int = NON_FAVORITE_RANK,
) -> PreferenceVectors:
    """Build a vector per user in ``favorites``, using ``fill_value`` for non-favorite genres.

    ``genres`` defaults to all distinct genres in ``favorites``, in code point order.
    """
    entries = collect_list(struct("genre", "genre_rank"))
    ranks = favorites.groupBy("user_id").agg(map_from_entries(entries).alias("ranks"))
    if genres is None:
        ranks = materialize(ranks)
        genres = list_genres(ranks.select(explode(map_keys("ranks")).alias("genre")))
    features = transform(
        genre_array(genres),
        lambda genre: coalesce(try_element_at("ranks", genre), lit(fill_value)),
    )
    return PreferenceVectors(
        list(genres), ranks.select("user_id", features.alias("cells"))
    )


def build_user_vectors(
    movies: DataFrame, ratings: DataFrame, genres: Sequence[str] | None = None
) -> PreferenceVectors:
    """Build ``taste_vectors`` directly from the ratings."""
    return taste_vectors(favorite_genres(user_genre_counts(movies, ratings)), genres)


def genre_rank_matrix(
    favorites: DataFrame,
    genres: Sequence[str] | None = None,
    fill_value: int = NON_FAVORITE_RANK,
) -> DataFrame:
    """Return ``taste_vectors`` in wide format, with names from ``make_genre_column_names``."""
    return taste_vectors(favorites, genres, fill_value).as_columns()
