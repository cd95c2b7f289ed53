"""Merge a raw CSV delivery into the dataset and publish a new version."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    isnotnull,
    lit,
    max_by,
    sort_array,
    struct,
)

from reeltally.concurrency import run_concurrently
from reeltally.functions.catalog import GENRE_SEPARATOR
from reeltally.jobs.publishing import Published
from reeltally.jobs.segmentation import SegmentStore
from reeltally.models.vectors import taste_vectors
from reeltally.operators.catalog import with_movie_details
from reeltally.operators.csv_lines import ACCEPTED, SKIPPED, validate_lines
from reeltally.operators.skew import repartition_materialized
from reeltally.sources import schemas
from reeltally.sources.scratch import materialize, scratch_scope
from reeltally.sources.versions import VersionedFolder

_CSV_LAYOUTS = {
    "movies": schemas.MOVIES_CSV,
    "ratings": schemas.RATINGS_CSV,
    "movie_tags": schemas.TAGS_CSV,
    "movie_links": schemas.LINKS_CSV,
}
_TABLES_KEYED_BY_MOVIE = ("movies", "movie_links")


@scratch_scope()
def publish_delivery(
    stored: Mapping[str, DataFrame] | Published,
    lines: DataFrame,
    output_folder: str,
    delivery: str,
) -> Published:
    """Merge incoming CSV lines into the four ``stored`` input tables and publish a new version.

    ``lines`` has columns ``file_kind``, ``line_id`` and ``line_text``. Movies and links are
    upserted using the last line per ``movie_id``; ratings and tags are appended. Malformed lines
    are written to ``quarantine/<table>``. The version includes fitted segments. The job is
    idempotent: if ``delivery`` was already published, that version is returned unchanged.
    """
    spark = lines.sparkSession
    label = f"delivery-{delivery}"
    versions = VersionedFolder(spark, output_folder)
    if existing_version := versions.find(label):
        return Published(spark, existing_version.path)

    def merge_table(version: Published, name: str) -> DataFrame:
        layout = _CSV_LAYOUTS[name]
        outcome = col("outcome")
        validated = materialize(
            validate_lines(lines.filter(col("file_kind") == layout.kind), layout)
        )
        rejected = validated.filter(~outcome.isin(ACCEPTED, SKIPPED))
        merge_fn = _upsert_rows if name in _TABLES_KEYED_BY_MOVIE else _append_rows
        tables = {
            name: merge_fn(stored[name], validated.filter(outcome == ACCEPTED)),
            f"quarantine/{name}": rejected.select(
                *lines.columns, outcome.alias("reason")
            ),
        }
        return version.write(tables)[name]

    with versions.commit(label) as path:
        version = Published(spark, path)
        merge_actions = [partial(merge_table, version, name) for name in _CSV_LAYOUTS]
        movies, ratings, *_ = run_concurrently(spark, merge_actions)
        favorites = repartition_materialized(
            version.derive(movies, ratings)["favorite_genres"], "user_id"
        )
        SegmentStore(spark, version.segments_folder).fit(taste_vectors(favorites))
    return version


def describe_version(version: Published) -> DataFrame:
    """Summarize a version with one row per movie and one per user, distinguished by ``kind``."""
    details = with_movie_details(
        version["movie_stats"], version["movie_links"], version["movie_tags"]
    )
    movies = details.select(
        lit("movie").alias("kind"),
        col("movie_id").alias("id"),
        *("title", "genres", "avg_rating", "watches", "imdb_id", "tag_count"),
    )
    ranked_genres = sort_array(collect_list(struct("genre_rank", "genre")))["genre"]
    users = (
        repartition_materialized(version["favorite_genres"], "user_id")
        .groupBy("user_id")
        .agg(array_join(ranked_genres, GENRE_SEPARATOR).alias("favorites"))
        .join(
            SegmentStore(version.spark, version.segments_folder).segments(), "user_id"
        )
        .select(
            lit("user").alias("kind"),
            col("user_id").alias("id"),
            "favorites",
            "segment",
        )
    )
    return movies.unionByName(users, allowMissingColumns=True)


def _append_rows(stored: DataFrame, accepted: DataFrame) -> DataFrame:
    return stored.union(accepted.select(*stored.columns))


def _upsert_rows(stored: DataFrame, accepted: DataFrame) -> DataFrame:
    latest_rows = (
        accepted.filter(isnotnull("movie_id"))
        .groupBy("movie_id")
        .agg(max_by(struct(*stored.columns), "line_id").alias("last"))
        .select("last.*")
    )
    return stored.join(latest_rows, "movie_id", "left_anti").unionByName(latest_rows)
