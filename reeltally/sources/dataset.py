"""Datasets stored as a folder of Parquet tables or CSV files."""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from reeltally.concurrency import run_concurrently
from reeltally.sources import csv_files, filesystem, schemas
from reeltally.sources.tables import read_table


@dataclass
class Dataset:
    """A folder of ``<table>.parquet`` files or folders. Tables are loaded lazily."""

    spark: SparkSession
    folder: str

    def _table(self, name: str, schema: StructType) -> DataFrame:
        return read_table(self.spark, f"{self.folder}/{name}.parquet", schema)

    def __getitem__(self, name: str) -> DataFrame:
        return getattr(self, name)

    @cached_property
    def movies(self) -> DataFrame:
        """The catalog, one row per movie."""
        return self._table("movies", schemas.MOVIES)

    @cached_property
    def ratings(self) -> DataFrame:
        """The full rating history."""
        return self._table("ratings", schemas.RATINGS)

    @cached_property
    def rating_updates(self) -> DataFrame:
        """The next incremental delivery of ratings."""
        return self._table("rating_updates", schemas.RATINGS)

    @cached_property
    def movie_tags(self) -> DataFrame:
        """Free-text tags that users applied to movies."""
        return self._table("movie_tags", schemas.MOVIE_TAGS)

    @cached_property
    def movie_links(self) -> DataFrame:
        """The mapping from movie ids to IMDb and TMDb ids."""
        return self._table("movie_links", schemas.MOVIE_LINKS)

    @cached_property
    def csv_lines(self) -> DataFrame:
        """Delivered CSV files, one row per line."""
        return self._table("csv_lines", schemas.CSV_LINES)

    @cached_property
    def typed_commands(self) -> DataFrame:
        """Raw commands entered by users."""
        return self._table("typed_commands", schemas.TYPED_COMMANDS)

    @cached_property
    def movie_lookups(self) -> DataFrame:
        """Searches by id or title, one row per term."""
        return self._table("movie_lookups", schemas.MOVIE_LOOKUPS)

    @cached_property
    def catalog_searches(self) -> DataFrame:
        """Searches by genre or year, one row per term."""
        return self._table("catalog_searches", schemas.CATALOG_SEARCHES)

    @cached_property
    def user_groups(self) -> DataFrame:
        """Groups of users queried together, one row per member."""
        return self._table("user_groups", schemas.USER_GROUPS)

    @cached_property
    def user_pairs(self) -> DataFrame:
        """Requests to compare two users."""
        return self._table("user_pairs", schemas.USER_PAIRS)

    @cached_property
    def rec_requests(self) -> DataFrame:
        """Requests for a user's full list of recommendations."""
        return self._table("rec_requests", schemas.REC_REQUESTS)


class CsvDataset:
    """A folder with ``movies.csv``, ``ratings.csv``, ``tags.csv`` and ``links.csv``.

    Each may be a single file or a folder of part files. Options are passed to ``csv_files.scan``.
    """

    def __init__(self, spark: SparkSession, folder: str, **options: bool) -> None:
        paths = {
            kind: f"{folder}/{csv.file_name}"
            for kind, csv in schemas.CSV_LAYOUTS.items()
        }
        missing = [
            path for path in paths.values() if not filesystem.exists(spark, path)
        ]
        if missing:
            raise FileNotFoundError(f"Missing CSV input: {', '.join(missing)}")
        self.movies = csv_files.scan_movies(spark, paths["movies"], **options)
        self.ratings = csv_files.scan_ratings(spark, paths["ratings"], **options)
        self.movie_tags = csv_files.scan_tags(spark, paths["tags"], **options)
        self.movie_links = csv_files.scan_links(spark, paths["links"], **options)


def export_csv_dataset(dataset: Dataset | CsvDataset, folder: str) -> None:
    """Write the four base tables, unchanged, in the layout that ``CsvDataset`` reads."""

    def export_table(df: DataFrame, layout: schemas.CsvLayout) -> None:
        csv_files.write_csv(
            df.toDF(*layout.file_schema.names), f"{folder}/{layout.file_name}"
        )

    export_tasks = [
        lambda: export_table(dataset.movies, schemas.MOVIES_CSV),
        lambda: export_table(dataset.ratings, schemas.RATINGS_CSV),
        lambda: export_table(dataset.movie_tags, schemas.TAGS_CSV),
        lambda: export_table(dataset.movie_links, schemas.LINKS_CSV),
    ]
    run_concurrently(dataset.movies.sparkSession, export_tasks)
