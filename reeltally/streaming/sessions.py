"""Sessionization of user ratings with support for arbitrarily late data.

Spark's ``session_window`` either needs a watermark or rewrites every session in every batch. This
job uses *slots* instead: fixed time buckets as long as the session gap. A user's ratings within one
slot always belong to the same session, so they are pre-aggregated before any window function runs.
This leaves at most one row per user and slot, regardless of rating volume.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    floor,
    isnotnull,
    lit,
    sequence,
    when,
)
from pyspark.sql.streaming import DataStreamWriter

from reeltally.functions.ratings import is_valid_user_id, rating_or_zero
from reeltally.functions.times import is_plausible_time
from reeltally.operators.skew import skew_join
from reeltally.sources.key_filter import build_key_filter
from reeltally.sources.keyed_table import KeyedTable
from reeltally.sources.schemas import DOUBLE, LONG, build_schema
from reeltally.sources.tables import append_rows, read_table
from reeltally.streaming.job import StreamJob, batch_name, computed

_KEY = ["user_id", "started_at"]
_SESSION_SCHEMA = build_schema(
    user_id=LONG,
    started_at=LONG,
    ended_at=LONG,
    rating_count=LONG,
    movie_count=LONG,
    stars=DOUBLE,
)
_SLOT_MOVIE_SCHEMA = build_schema(user_id=LONG, slot=LONG, movie_id=LONG)


def _merge_sessions(intervals: DataFrame, gap: int) -> DataFrame:
    """Merge intervals at most ``gap`` apart and return the changes caused by ``is_new`` intervals.

    The result has a row for each new or updated session, and a tombstone with null metrics for each
    stored session that was merged into another.
    """
    user_window = Window.partitionBy("user_id").orderBy("started_at", "is_new")
    previous_end = F.max("ended_at").over(
        user_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    session_window = Window.partitionBy("user_id", "session_start")
    is_session_start = col("opens")
    is_new = col("is_new")

    def aggregate_on_first_row(aggregate: Column) -> Column:
        return when(is_session_start, aggregate.over(session_window))

    return (
        intervals.withColumn(
            "opens", coalesce(col("started_at") - previous_end > gap, lit(True))
        )
        .withColumn(
            "session_start",
            F.max(when(is_session_start, col("started_at"))).over(user_window),
        )
        .withColumns(
            {
                "has_grown": bool_or(is_new).over(session_window),
                "ended_at": aggregate_on_first_row(F.max("ended_at")),
                "rating_count": aggregate_on_first_row(F.sum("rating_count")),
                "stars": aggregate_on_first_row(F.sum("stars")),
            }
        )
        .filter(col("has_grown"))
        .filter(
            is_session_start | (~is_new & (col("started_at") > col("session_start")))
        )
        .select(*_KEY, "ended_at", "rating_count", "stars")
    )


class RatingSessions(StreamJob):
    """Groups each user's ratings into sessions separated by more than ``gap`` seconds of inactivity.

    Each batch upserts only the affected sessions. A late row can extend a session or merge two.
    """

    def __init__(self, spark: SparkSession, folder: str, gap: int = 1800) -> None:
        super().__init__(spark, folder)
        self._gap = gap
        self._sessions = KeyedTable(spark, f"{folder}/sessions", _SESSION_SCHEMA, _KEY)
        self._slot_movies = f"{folder}/slot_movies"

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        valid_ratings = stream.filter(is_valid_user_id() & is_plausible_time())
        with_slot = valid_ratings.withColumn("slot", self._slot("rated_at"))
        return with_slot.writeStream.foreachBatch(self._store)

    def result(self) -> DataFrame:
        return (
            self._sessions_so_far()
            .withColumn("mean_rating", col("stars") / col("rating_count"))
            .drop("stars")
        )

    def _slot(self, time_col: str) -> Column:
        return floor(col(time_col) / self._gap)

    def _sessions_so_far(self, users: DataFrame | None = None) -> DataFrame:
        return self._sessions.read(matching=users).filter(isnotnull("rating_count"))

    def _store(self, batch: DataFrame, batch_id: int) -> None:
        if self._sessions.has(batch_name(batch_id)):
            return
        # These rows are only used for distinct counts, so duplicates from a retry are harmless.
        slot_movies = batch.select(*_SLOT_MOVIE_SCHEMA.names).dropna().distinct()
        append_rows(slot_movies, self._slot_movies, sort_by=["user_id", "slot"])

        new_intervals = batch.groupBy("user_id", "slot").agg(
            F.min("rated_at").alias("started_at"),
            F.max("rated_at").alias("ended_at"),
            count("*").alias("rating_count"),
            F.sum(rating_or_zero()).alias("stars"),
            lit(True).alias("is_new"),
        )
        stored = self._sessions_so_far(batch.select("user_id")).withColumn(
            "is_new", lit(False)
        )
        intervals = stored.drop("movie_count").unionByName(new_intervals.drop("slot"))
        with computed(_merge_sessions(intervals, self._gap)) as changes:
            with_counts = changes.join(self._movie_counts(changes), _KEY, "left")
            self._sessions.upsert(
                with_counts.fillna(0, ["movie_count"]), batch_name(batch_id)
            )

    def _movie_counts(self, sessions: DataFrame) -> DataFrame:
        """Count distinct movies per session, skipping older files and unrelated users."""
        first_slot = self._slot("started_at")
        last_slot = self._slot("ended_at")
        min_slot = sessions.agg(F.min(first_slot)).first()[0]
        slots = sessions.select(
            *_KEY, explode(sequence(first_slot, last_slot)).alias("slot")
        )
        slot_movies = read_table(self.spark, self._slot_movies, _SLOT_MOVIE_SCHEMA)
        user_movies = slot_movies.transform(
            build_key_filter(sessions.select("user_id"))
        )
        return (
            skew_join(
                user_movies.filter(col("slot") >= min_slot), slots, ["user_id", "slot"]
            )
            .groupBy(*_KEY)
            .agg(count_distinct("movie_id").alias("movie_count"))
        )
