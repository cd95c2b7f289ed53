"""Tables that are updated incrementally from a batch, without reprocessing earlier ratings.

Every batch has an id. Commits are atomic and already committed batch ids are skipped, so a job that
fails at any point can be rerun safely.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, isnull, max_by, struct, when
from pyspark.sql.types import DecimalType

from reeltally.concurrency import run_concurrently
from reeltally.functions.catalog import STANDARD_GENRES
from reeltally.functions.ratings import recency_sort_key
from reeltally.operators.catalog import compute_rating_totals, stats_from_totals
from reeltally.operators.csv_lines import ACCEPTED, SKIPPED, validate_lines
from reeltally.operators.skew import repartition_by_size, repartition_materialized
from reeltally.operators.taste import FAVORITE_RANKS, rank_genres, user_genre_counts
from reeltally.operators.watches import latest_ratings
from reeltally.sources import schemas
from reeltally.sources.keyed_table import KeyedTable
from reeltally.sources.schemas import DOUBLE, INT, LONG, TEXT, build_schema
from reeltally.sources.scratch import materialize, scratch_scope
from reeltally.sources.versions import VersionedFolder

RATING_TOTALS_SCHEMA = build_schema(
    movie_id=LONG,
    rating_units=DOUBLE,
    fine_stars=DecimalType(38, 18),
    rating_rows=LONG,
    watches=LONG,
)
RANKED_GENRES_SCHEMA = build_schema(
    user_id=LONG, genre=TEXT, watch_count=LONG, genre_rank=INT
)


class MovieStatsStore:
    """Store of unrounded rating totals per movie, used to derive exact statistics."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        sums = [F.sum(name).alias(name) for name in RATING_TOTALS_SCHEMA.names[1:]]
        self.table = KeyedTable(
            spark, path, RATING_TOTALS_SCHEMA, ["movie_id"], combine=sums
        )

    def rebuild(self, ratings: DataFrame) -> None:
        """Rebuild the table from the full set of ratings."""
        self.table.replace(compute_rating_totals(ratings))

    def apply(self, ratings: DataFrame, batch_id: str) -> None:
        """Add a batch of ratings to the totals without replacing earlier ratings."""
        self.table.upsert(compute_rating_totals(ratings), batch_id)

    def stats(self, movies: DataFrame) -> DataFrame:
        """Return the current movie statistics."""
        return stats_from_totals(movies, self.table.read())


class FavoritesStore:
    """Store of watch counts and ranks per user and genre.

    Counts and favorites share one table so that they stay consistent. A genre that drops out of the
    favorites keeps its count in case it re-enters later.
    """

    def __init__(self, spark: SparkSession, path: str, movies: DataFrame) -> None:
        self.table = KeyedTable(spark, path, RANKED_GENRES_SCHEMA, ["user_id", "genre"])
        self._movies = movies

    def rebuild(self, ratings: DataFrame) -> None:
        """Rebuild the table from the full set of ratings."""
        self.table.replace(rank_genres(user_genre_counts(self._movies, ratings)))

    def apply(self, ratings: DataFrame, batch_id: str) -> None:
        """Add a batch of ratings to the counts, re-ranking and rewriting only the affected users."""
        # Each rating pulls in all of its user's genre counts. The estimate only sizes partitions.
        estimated_rows = ratings.count() * len(STANDARD_GENRES)
        users = repartition_by_size(
            ratings.select("user_id").distinct(), estimated_rows, "user_id"
        )
        existing_counts = self.table.read(matching=users).drop("genre_rank")
        batch_counts = user_genre_counts(self._movies, ratings)
        counts = (
            repartition_by_size(
                existing_counts.unionByName(batch_counts), estimated_rows, "user_id"
            )
            .groupBy("user_id", "genre")
            .agg(F.sum("watch_count").alias("watch_count"))
        )
        self.table.upsert(rank_genres(counts), batch_id)

    def counts(self) -> DataFrame:
        """Return the current watch counts per user and genre."""
        return self.table.read().drop("genre_rank")

    def favorites(self) -> DataFrame:
        """Return each user's current favorite genres."""
        return self.table.read().filter(col("genre_rank") <= FAVORITE_RANKS)

    def favorites_after(self, batch_id: str) -> DataFrame:
        """Return the favorite genres of the users in a batch, as of that batch."""
        return self.table.delivered(batch_id).filter(
            col("genre_rank") <= FAVORITE_RANKS
        )


class CurrentRatingsStore:
    """Store of the latest rating per user and movie."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.table = KeyedTable(spark, path, schemas.RATINGS, ["user_id", "movie_id"])

    def rebuild(self, ratings: DataFrame) -> None:
        """Rebuild the table from the full set of ratings."""
        self.table.replace(latest_ratings(ratings))

    def apply(self, ratings: DataFrame, batch_id: str) -> None:
        """Upsert a batch of ratings, ignoring stale and duplicate rows."""
        key = self.table.key
        existing = self.table.read(matching=ratings.select(key)).select(
            *key, recency_sort_key().alias("old")
        )
        joined = latest_ratings(ratings).join(existing, key, "left")
        should_upsert = isnull("old") | (recency_sort_key() > col("old"))
        self.table.upsert(joined.filter(should_upsert), batch_id)


class CatalogStore:
    """Movie catalog updated from batches of CSV lines, with a quarantine for rejected lines."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.table = KeyedTable(spark, f"{path}/movies", schemas.MOVIES, ["movie_id"])
        self.quarantine = VersionedFolder(spark, f"{path}/quarantine")

    def rebuild(self, movies: DataFrame) -> None:
        """Rebuild the table from the full catalog."""
        self.table.replace(movies)

    @scratch_scope()
    def apply(self, lines: DataFrame, batch_id: str) -> None:
        """Upsert movies, keeping the valid line with the highest ``line_id`` for each movie."""
        outcome = col("outcome")
        reason = when(outcome != ACCEPTED, outcome).when(
            isnull("movie_id"), "no_movie_id"
        )
        records = validate_lines(lines, schemas.MOVIES_CSV).filter(outcome != SKIPPED)
        validated = materialize(records.withColumn("reason", reason))
        if self.quarantine.find(batch_id) is None:
            with self.quarantine.commit(batch_id) as path:
                rejected = validated.filter(isnotnull("reason")).select(
                    *lines.columns, "reason"
                )
                rejected.write.parquet(path)
        latest_records = (
            validated.filter(isnull("reason"))
            .groupBy("movie_id")
            .agg(max_by(struct("title", "genres"), "line_id").alias("last"))
        )
        self.table.upsert(latest_records.select("movie_id", "last.*"), batch_id)


def apply_ratings_batch(
    movies: DataFrame, ratings: DataFrame, folder: str, batch_id: str
) -> None:
    """Apply a batch to the three ratings-derived stores under ``folder``.

    The stores are initially empty, so historical ratings can be backfilled as the first batch.
    """
    spark = ratings.sparkSession
    stores = [
        MovieStatsStore(spark, f"{folder}/movie_totals"),
        FavoritesStore(spark, f"{folder}/genres", movies),
        CurrentRatingsStore(spark, f"{folder}/current_ratings"),
    ]
    run_concurrently(
        spark, [partial(store.apply, ratings, batch_id) for store in stores]
    )


def label_changes(before: DataFrame, table: KeyedTable, batch_id: str) -> DataFrame:
    """Return the table with the batch's ``change`` to each row: inserted, updated or kept."""
    key = table.key
    batch_rows = table.delivered(batch_id)
    values = struct(*(name for name in before.columns if name not in key))
    old = col("old")
    replaced = before.join(batch_rows, key, "left_semi").select(
        *key, values.alias("old")
    )
    change = when(old.isNull(), "inserted").when(values != old, "updated")
    changes = batch_rows.join(replaced, key, "left").select(
        *key, change.alias("change")
    )
    return table.read().join(changes, key, "left").fillna({"change": "kept"})


def diff_favorites(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the genres that ``entered``, ``left`` or ``moved`` within each user's favorites.

    ``after`` is counted eagerly to size the partitions for the join.
    """
    key = ["user_id", "genre"]
    old = col("old_rank")
    new = col("new_rank")
    old_ranks = before.select(*key, col("genre_rank").alias("old_rank"))
    new_ranks = repartition_materialized(
        after.select(*key, col("genre_rank").alias("new_rank")), *key
    )
    change = when(old.isNull(), "entered").when(new.isNull(), "left").otherwise("moved")
    return (
        old_ranks.join(new_ranks, key, "full")
        .filter(~old.eqNullSafe(new))
        .withColumn("change", change)
    )
