"""Queries that write a table, apply an incremental batch and report the changes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from reeltally.jobs import delivery, erasure, incremental, publishing
from reeltally.operators.catalog import CATALOG_COLUMNS, with_year
from reeltally.operators.watches import filter_by_users
from reeltally.plans.inputs import Inputs
from reeltally.sources.schemas import MOVIES_CSV
from reeltally.sources.scratch import new_work_path

_DELIVERY = "next"


def upsert_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the batch and return the latest rating per user and movie with its change type."""
    data = Inputs(spark, data_dir)
    store = incremental.CurrentRatingsStore(
        spark, new_work_path(spark, "current-ratings")
    )
    store.rebuild(data.ratings)
    before = store.table.read()
    store.apply(data.rating_updates, _DELIVERY)
    return incremental.label_changes(before, store.table, _DELIVERY)


def merge_catalog_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge incoming movie CSVs into the catalog and return each movie with its change type."""
    data = Inputs(spark, data_dir)
    store = incremental.CatalogStore(spark, new_work_path(spark, "catalog"))
    store.rebuild(data.movies)
    store.apply(data.csv_lines.filter(col("file_kind") == MOVIES_CSV.kind), _DELIVERY)
    merged = incremental.label_changes(data.movies, store.table, _DELIVERY)
    return with_year(merged).select(*CATALOG_COLUMNS, "change")


def refresh_movie_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each movie's mean rating and watch count before and after applying the batch."""
    data = Inputs(spark, data_dir)
    store = incremental.MovieStatsStore(spark, new_work_path(spark, "movie-totals"))
    store.rebuild(data.ratings)
    before = store.stats(data.movies).select("movie_id", "avg_rating", "watches")
    store.apply(data.rating_updates, _DELIVERY)
    after = store.stats(data.movies).select(*before.columns)
    return before.toDF("movie_id", "old_avg_rating", "old_watches").join(
        after, "movie_id"
    )


def refresh_favorites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the batch and return each user's added, removed or reranked favorite genres."""
    data = Inputs(spark, data_dir)
    store = incremental.FavoritesStore(
        spark, new_work_path(spark, "favorites"), data.movies
    )
    store.rebuild(data.ratings)
    before = filter_by_users(store.favorites(), data.rating_updates, bounded=True)
    store.apply(data.rating_updates, _DELIVERY)
    return incremental.diff_favorites(before, store.favorites_after(_DELIVERY))


def publish_delivery(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Merge incoming CSV lines into the dataset, publish it and list its movies and users."""
    data = Inputs(spark, data_dir)
    base_tables = {name: data[name] for name in publishing.INPUT_TABLES}
    output = output or new_work_path(spark, "published")
    version = delivery.publish_delivery(base_tables, data.csv_lines, output, _DELIVERY)
    return delivery.describe_version(version)


def erase_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the dataset, erase the users in ``user_groups`` and report the impact per movie."""
    data = Inputs(spark, data_dir)
    output = new_work_path(spark, "published")
    publishing.publish_tables(
        {name: data[name] for name in publishing.INPUT_TABLES}, output
    )
    return erasure.erase_users(output, data.user_groups, "listed")
