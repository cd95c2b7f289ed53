"""Publish a dataset: its four input tables and the derived tables that the commands query.

All tables are committed atomically as one version of the output folder, so a failed run leaves the
previous version available and can be retried safely.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lit, when, zeroifnull

from reeltally.concurrency import run_concurrently
from reeltally.functions.ratings import is_valid_user_id
from reeltally.operators.catalog import movie_reviews, movie_stats
from reeltally.operators.skew import repartition_materialized
from reeltally.operators.taste import favorite_genres, user_genre_counts
from reeltally.sources.csv_files import split_malformed_rows
from reeltally.sources.dataset import CsvDataset
from reeltally.sources.scratch import scratch_scope
from reeltally.sources.tables import write_table
from reeltally.sources.versions import VersionedFolder

INPUT_TABLES = ("movies", "ratings", "movie_tags", "movie_links")
DERIVED_TABLES = (
    "movie_reviews",
    "movie_stats",
    "user_genre_counts",
    "favorite_genres",
)


@dataclass(frozen=True)
class Published:
    """One version of a published dataset. Index it by table name to read that table."""

    spark: SparkSession
    path: str

    def __getitem__(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.path}/{name}")

    @property
    def segments_folder(self) -> str:
        """The folder that stores this version's taste segments once they are fitted."""
        return f"{self.path}/segments"

    def write(self, tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        """Write tables concurrently to an uncommitted version and read them back."""

        def write_sorted(name: str, df: DataFrame) -> DataFrame:
            # Sorting lets queries that filter on a few users skip nearly all Parquet pages.
            sort_key = "user_id" if "user_id" in df.columns else df.columns[0]
            return write_table(df.sortWithinPartitions(sort_key), f"{self.path}/{name}")

        written = run_concurrently(
            self.spark, [partial(write_sorted, *table) for table in tables.items()]
        )
        return dict(zip(tables, written, strict=True))

    def derive(self, movies: DataFrame, ratings: DataFrame) -> dict[str, DataFrame]:
        """Write the four derived tables."""
        derived = self.write(
            {
                "movie_reviews": movie_reviews(movies, ratings),
                "movie_stats": movie_stats(movies, ratings),
                "user_genre_counts": user_genre_counts(movies, ratings),
            }
        )
        favorites = favorite_genres(
            repartition_materialized(derived["user_genre_counts"], "user_id")
        )
        return derived | self.write({"favorite_genres": favorites})


@scratch_scope()
def build_derived_tables(
    spark: SparkSession,
    input_folder: str,
    output_folder: str,
    line_breaks: bool = False,
) -> dict[str, DataFrame]:
    """Publish a folder of CSV inputs and return the eight tables by name.

    Malformed records do not fail the job. They are written to ``quarantine/<input table>``.
    """
    dataset = CsvDataset(
        spark, input_folder, line_breaks=line_breaks, mark_malformed=True
    )
    parse_actions = [
        partial(split_malformed_rows, getattr(dataset, name)) for name in INPUT_TABLES
    ]
    tables = {}
    for name, (valid, malformed) in zip(
        INPUT_TABLES, run_concurrently(spark, parse_actions), strict=True
    ):
        tables |= {name: valid, f"quarantine/{name}": malformed}
    published = publish_tables(tables, output_folder)
    return {name: published[name] for name in (*INPUT_TABLES, *DERIVED_TABLES)}


def publish_tables(
    inputs: Mapping[str, DataFrame], output_folder: str
) -> dict[str, DataFrame]:
    """Publish the input tables and their derived tables, and return all of them by name."""
    spark = inputs["movies"].sparkSession
    with VersionedFolder(spark, output_folder).commit("tables") as path:
        version = Published(spark, path)
        stored = version.write(inputs)
        return stored | version.derive(stored["movies"], stored["ratings"])


def read_published(spark: SparkSession, folder: str) -> Published:
    """Return the latest committed version."""
    return Published(spark, VersionedFolder(spark, folder).require_latest().path)


def _compute_table_metrics(name: str, table: DataFrame) -> DataFrame:
    def metric_or_zero(column: str, metric: Column) -> Column:
        return zeroifnull(metric) if column in table.columns else lit(0).cast("long")

    valid_user_id = when(is_valid_user_id(), col("user_id"))
    total = sum(
        metric_or_zero(column, F.sum(column)) for column in ("watches", "watch_count")
    )
    return table.agg(
        lit(name).alias("table_name"),
        count("*").alias("row_count"),
        metric_or_zero("user_id", count_distinct(valid_user_id)).alias("users"),
        metric_or_zero("movie_id", count_distinct("movie_id")).alias("movie_count"),
        total.alias("total"),
    )


def describe_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return audit metrics per table: row count, distinct users and movies, and total watches."""
    return reduce(
        DataFrame.union,
        (_compute_table_metrics(name, table) for name, table in tables.items()),
    )
