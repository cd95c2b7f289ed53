"""Jobs that load valid rows into a table and quarantine invalid rows with a rejection reason."""

from typing import NamedTuple

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import col, count

from reeltally.concurrency import run_concurrently
from reeltally.operators.csv_lines import ACCEPTED, SKIPPED, validate_lines
from reeltally.operators.quality import flag_invalid_ratings
from reeltally.operators.skew import repeat_rows
from reeltally.sources.schemas import CsvLayout
from reeltally.sources.scratch import materialize, scratch_scope
from reeltally.sources.tables import write_table
from reeltally.sources.versions import VersionedFolder


class SplitResult(NamedTuple):
    """DataFrames that read the written table and its quarantine."""

    table: DataFrame
    quarantine: DataFrame


def _publish_split(
    source: DataFrame, valid: DataFrame, invalid: DataFrame, folder: str
) -> SplitResult:
    """Publish both outputs as one version, only if their row counts add up to the source count."""
    spark = source.sparkSession

    def write_and_count(df: DataFrame, target_path: str) -> tuple[DataFrame, int]:
        observation = Observation()
        stored = write_table(
            df.observe(observation, count("*").alias("rows")), target_path
        )
        return stored, observation.get["rows"]

    with VersionedFolder(spark, folder).commit("load") as path:
        actions = [
            lambda: write_and_count(valid, f"{path}/table"),
            lambda: write_and_count(invalid, f"{path}/quarantine"),
            source.count,
        ]
        (table, accepted), (quarantine, rejected), expected = run_concurrently(
            spark, actions
        )
        if accepted + rejected != expected:
            raise RuntimeError(
                f"Of {expected} rows, {accepted + rejected} were written to {path}"
            )
    return SplitResult(table, quarantine)


def load_csv(lines: DataFrame, layout: CsvLayout, folder: str) -> SplitResult:
    """Load CSV lines into a typed table, quarantining malformed lines unchanged.

    ``lines`` must have a ``line_text`` column, as returned by ``csv_files.read_lines``. Its other
    columns, such as the file name, are kept in the quarantine. Headers and empty lines are skipped.
    """
    outcome = col("outcome")
    # Cache so that each line is parsed only once for both outputs.
    validated = validate_lines(lines, layout).filter(outcome != SKIPPED).persist()
    try:
        return _publish_split(
            validated,
            validated.filter(outcome == ACCEPTED).select(*layout.schema.names),
            validated.filter(outcome != ACCEPTED).select(
                *lines.columns, outcome.alias("reason")
            ),
            folder,
        )
    finally:
        validated.unpersist()


@scratch_scope()
def validate_ratings(movies: DataFrame, ratings: DataFrame, folder: str) -> SplitResult:
    """Split ratings into valid and quarantined rows. Duplicates of a valid row get reason ``repeat``."""
    flagged = materialize(flag_invalid_ratings(movies, ratings))
    is_valid = col("reason").isNull()
    rejected_counts = flagged.withColumn(
        "copies", col("copies") - is_valid.cast("long")
    )
    return _publish_split(
        ratings,
        flagged.filter(is_valid).select(*ratings.columns),
        repeat_rows(rejected_counts.fillna({"reason": "repeat"}), "copies"),
        folder,
    )
