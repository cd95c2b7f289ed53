"""Erase user data from a published dataset.

Erasure publishes a new version. Earlier versions and their quarantine tables still contain the
users' rows until they expire, which this library leaves to the storage system's retention policy.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from reeltally.functions.ratings import is_valid_user_id
from reeltally.jobs.publishing import INPUT_TABLES, Published
from reeltally.jobs.segmentation import SegmentStore
from reeltally.operators.catalog import movie_reviews, movie_stats
from reeltally.operators.skew import estimate_skew, salted_join, skew_join
from reeltally.operators.watches import filter_by_users
from reeltally.sources.scratch import materialize, scratch_scope
from reeltally.sources.versions import VersionedFolder

_REPORT = "erasure_report"


@scratch_scope()
def erase_users(folder: str, users: DataFrame, request: str) -> DataFrame:
    """Republish the latest version in ``folder``, excluding the valid user ids in ``users``.

    Returns one row per movie with ``removed_ratings``, ``removed_tags``, ``old_avg_rating`` and the
    updated ``avg_rating`` and ``watches``. The job is idempotent: repeating a completed ``request``
    changes nothing and returns the same report. Remaining users keep their segment assignments.
    """
    spark = users.sparkSession
    label = f"erasure-{request}"
    versions = VersionedFolder(spark, folder)
    if existing_version := versions.find(label):
        return Published(spark, existing_version.path)[_REPORT]
    source = Published(spark, versions.require_latest().path)
    erased_ids = materialize(
        users.select("user_id").filter(is_valid_user_id()).distinct()
    )

    def drop_erased_users(df: DataFrame) -> DataFrame:
        if "user_id" not in df.columns:
            return df
        n_tasks, hot_keys = estimate_skew(df, "user_id")
        if n_tasks:
            retained = salted_join(
                df, erased_ids, ["user_id"], hot_keys["user_id"], "left_anti", n_tasks
            )
        else:
            retained = skew_join(df, erased_ids, "user_id", "left_anti")
        return retained.select(*df.columns)

    with versions.commit(label) as path:
        target = Published(spark, path)
        # Genre counts and favorites are independent per user, so filtering them is sufficient.
        tables_to_filter = (*INPUT_TABLES, "user_genre_counts", "favorite_genres")
        tables = target.write(
            {name: drop_erased_users(source[name]) for name in tables_to_filter}
        )
        inputs = tables["movies"], tables["ratings"]
        tables |= target.write(
            {
                "movie_stats": movie_stats(*inputs),
                "movie_reviews": movie_reviews(*inputs),
            }
        )
        source_store, target_store = (
            SegmentStore(spark, v.segments_folder) for v in (source, target)
        )
        if source_store.is_fitted():
            target_store.save(
                source_store.model(), drop_erased_users(source_store.segments())
            )
            tables["segments"] = target_store.segments()
        _verify_users_erased(tables, erased_ids)
        report = target.write(
            {_REPORT: _report(source, tables["movie_stats"], erased_ids)}
        )[_REPORT]
    return report


def _verify_users_erased(tables: dict[str, DataFrame], erased_ids: DataFrame) -> None:
    violations = (
        filter_by_users(df.select("user_id").distinct(), erased_ids).withColumn(
            "table", lit(name)
        )
        for name, df in tables.items()
        if "user_id" in df.columns
    )
    if (
        failed_table := reduce(DataFrame.union, violations)
        .agg(F.min("table"))
        .first()[0]
    ):
        raise RuntimeError(f"The table {failed_table} still names an erased user")


def _report(source: Published, stats: DataFrame, erased_ids: DataFrame) -> DataFrame:
    report = source["movie_stats"].select(
        "movie_id", col("avg_rating").alias("old_avg_rating")
    )
    table_by_metric = {"removed_ratings": "ratings", "removed_tags": "movie_tags"}
    for metric, table in table_by_metric.items():
        removed_counts = (
            filter_by_users(source[table], erased_ids).groupBy("movie_id").count()
        )
        report = report.join(
            removed_counts.toDF("movie_id", metric), "movie_id", "left"
        )
    return (
        report.fillna(0, list(table_by_metric))
        .join(stats, "movie_id")
        .select("movie_id", *table_by_metric, "old_avg_rating", "avg_rating", "watches")
    )
