"""Queries over the log of user-entered commands."""

from pyspark.sql import DataFrame, SparkSession

from reeltally.operators import commands
from reeltally.plans.inputs import Inputs


def parse_commands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each logged command and parse valid ones into a verb and arguments."""
    return commands.parse_commands(Inputs(spark, data_dir).typed_commands)


def answer_commands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the result size of each logged command. Invalid commands do not affect the others."""
    inputs = Inputs(spark, data_dir)
    return commands.answer_commands(
        inputs.movies, inputs.ratings, inputs.typed_commands
    )
