"""Queries that load, validate and export data. Output goes to a new directory by default."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from reeltally.jobs import loading, publishing
from reeltally.operators import csv_lines, quality
from reeltally.plans.inputs import Inputs
from reeltally.sources import csv_files, schemas
from reeltally.sources.dataset import export_csv_dataset
from reeltally.sources.scratch import create_scratch_folder, new_work_path


def _load(
    spark: SparkSession, data_dir: str, layout: schemas.CsvLayout, output: str | None
) -> DataFrame:
    lines = Inputs(spark, data_dir).csv_lines.filter(col("file_kind") == layout.kind)
    return loading.load_csv(
        lines, layout, output or new_work_path(spark, layout.kind)
    ).table


def load_movies_csv(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load movie CSVs into a typed table, preserving titles and quarantining bad lines."""
    return _load(spark, data_dir, schemas.MOVIES_CSV, output)


def load_ratings_csv(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load rating CSVs into a typed table, quarantining bad lines."""
    return _load(spark, data_dir, schemas.RATINGS_CSV, output)


def load_tags_csv(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load tag CSVs into a typed table, preserving free text and quarantining bad lines."""
    return _load(spark, data_dir, schemas.TAGS_CSV, output)


def load_links_csv(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load external IDs into a typed table, preserving leading zeros and quarantining bad lines."""
    return _load(spark, data_dir, schemas.LINKS_CSV, output)


def infer_csv_schemas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the column types of each input CSV file from all of its values."""
    return csv_lines.infer_schemas(Inputs(spark, data_dir).csv_lines)


def build_derived_tables(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run the initial load on a CSV export of the dataset and summarize its inputs and outputs."""
    csv_dir = create_scratch_folder(spark, "csv")
    export_csv_dataset(Inputs(spark, data_dir), csv_dir)
    output = output or new_work_path(spark, "derived")
    tables = publishing.build_derived_tables(spark, csv_dir, output, line_breaks=True)
    return publishing.describe_tables(tables)


def export_movie_stats_csv(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    overwrite: bool = False,
) -> DataFrame:
    """Export movie statistics to CSV and return the data read back from the export."""
    stats = Inputs(spark, data_dir).stats
    output = output or new_work_path(spark, "movie-stats")
    csv_files.write_csv(stats, output, overwrite=overwrite)
    return csv_files.read_csv(spark, output, stats.schema, multiline=True)


def validate_ratings(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the valid ratings and return the quarantined rows with their rejection reasons."""
    data = Inputs(spark, data_dir)
    output = output or new_work_path(spark, "validated")
    return loading.validate_ratings(data.movies, data.ratings, output).quarantine


def dataset_integrity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orphaned, duplicate and unparseable rows in the four base tables."""
    data = Inputs(spark, data_dir)
    return quality.integrity_report(
        data.movies, data.ratings, data.movie_tags, data.movie_links
    )


def duplicate_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find movies with duplicate titles, which make lookups ambiguous and split ratings."""
    return quality.duplicate_titles(Inputs(spark, data_dir).stats)
