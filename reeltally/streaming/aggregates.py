"""Streaming jobs that maintain per-movie and per-user tables. Batches write only changed rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from reeltally.functions.ratings import recency_sort_key
from reeltally.jobs.incremental import RATING_TOTALS_SCHEMA, FavoritesStore
from reeltally.operators.catalog import (
    compute_rating_totals,
    stats_from_totals,
    with_popularity_score,
)
from reeltally.operators.watches import latest_ratings
from reeltally.sources.keyed_table import KeyedTable
from reeltally.sources.schemas import LONG, RATINGS, build_schema
from reeltally.streaming.job import StreamJob, batch_name, computed


class LiveMovieStats(StreamJob):
    """Maintains each movie's mean rating, watch count and popularity score.

    The state is three running totals per movie. The catalog is joined at read time, so a movie
    added to it later still includes its earlier ratings.
    """

    def __init__(self, spark: SparkSession, folder: str, movies: DataFrame) -> None:
        super().__init__(spark, folder)
        self._movies = movies
        self._totals = KeyedTable(
            spark, f"{folder}/totals", RATING_TOTALS_SCHEMA, ["movie_id"]
        )

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        return (
            compute_rating_totals(stream)
            .writeStream.outputMode("update")
            .foreachBatch(self._store)
        )

    def result(self) -> DataFrame:
        stats = with_popularity_score(
            stats_from_totals(self._movies, self._totals.read())
        )
        return stats.select("movie_id", "avg_rating", "watches", "score")

    def _store(self, batch_df: DataFrame, batch_id: int) -> None:
        with computed(batch_df):
            self._totals.upsert(batch_df, batch_name(batch_id))


class LiveFavoriteGenres(StreamJob):
    """Maintains each user's favorite genres, re-ranking only the users in each micro-batch."""

    def __init__(self, spark: SparkSession, folder: str, movies: DataFrame) -> None:
        super().__init__(spark, folder)
        self._favorites = FavoritesStore(spark, f"{folder}/genres", movies)

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        return stream.select("user_id", "movie_id").writeStream.foreachBatch(
            self._store
        )

    def result(self) -> DataFrame:
        return self._favorites.favorites()

    def _store(self, batch_df: DataFrame, batch_id: int) -> None:
        self._favorites.apply(batch_df, batch_name(batch_id))


class LiveLatestRatings(StreamJob):
    """Maintains the latest rating and the rating count for each user and movie.

    The table is as large as the rating history, so it is neither read per micro-batch nor held as
    streaming state. Each batch writes its own latest rows, which are merged by key on read and
    during compaction.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        latest = F.max(recency_sort_key())
        self._table = KeyedTable(
            spark,
            f"{folder}/ratings",
            StructType([*RATINGS, *build_schema(times_rated=LONG)]),
            ["user_id", "movie_id"],
            combine=[
                latest["rating"].alias("rating"),
                latest["rated_at"].alias("rated_at"),
                F.sum("times_rated").alias("times_rated"),
            ],
        )

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        return stream.writeStream.foreachBatch(self._store)

    def result(self) -> DataFrame:
        return self._table.read()

    def _store(self, batch_df: DataFrame, batch_id: int) -> None:
        self._table.upsert(latest_ratings(batch_df), batch_name(batch_id))
