"""Input tables from a data directory, plus derived DataFrames shared by many queries."""

from functools import cached_property

from pyspark.sql import DataFrame

from reeltally.operators.catalog import movie_stats
from reeltally.operators.taste import user_genre_counts
from reeltally.operators.watches import filter_by_users
from reeltally.sources.dataset import Dataset

# Train/test cutoff (2024-10-01 00:00 UTC). Models train on earlier data and are tested on the rest.
HOLDOUT_START = 1_727_740_800


class Inputs(Dataset):
    """A ``Dataset`` that also exposes the derived ``stats`` and ``counts`` DataFrames."""

    @cached_property
    def stats(self) -> DataFrame:
        """Rating statistics for every movie."""
        return movie_stats(self.movies, self.ratings)

    @cached_property
    def counts(self) -> DataFrame:
        """Watch counts per user and genre."""
        return user_genre_counts(self.movies, self.ratings)

    def counts_of(self, users: DataFrame) -> DataFrame:
        """Return ``counts`` for the given users, filtering the ratings before aggregation."""
        return user_genre_counts(self.movies, filter_by_users(self.ratings, users))
