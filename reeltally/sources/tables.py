"""Helpers for plain Parquet tables and small in-memory DataFrames."""

import secrets
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from reeltally.sources.key_filter import SMALL_PAGE_OPTIONS


def read_table(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a Parquet table with an explicit schema, which avoids a schema inference job."""
    return spark.read.schema(schema).parquet(path)


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write a new table and return a scan of it. Fails if the path exists."""
    df.write.parquet(path)
    return read_table(df.sparkSession, path, df.schema)


def append_rows(
    df: DataFrame, path: str, sort_by: Sequence[str], partition_by: Sequence[str] = ()
) -> None:
    """Append sorted files to a table, so ``build_key_filter`` can prune on the first sort key.

    Each write stages its files under its own attempt id. With the default id, it would also commit
    any output left behind by the completed tasks of a killed write.
    """
    writer = df.sortWithinPartitions(*partition_by, *sort_by).write.options(
        **SMALL_PAGE_OPTIONS
    )
    writer = writer.option("mapreduce.job.application.attempt.id", secrets.randbits(31))
    writer.partitionBy(*partition_by).parquet(path, mode="append")


def literal_frame(
    spark: SparkSession, rows: Iterable[tuple], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame from the given rows.

    Using Arrow embeds the rows in the plan as a local relation, so the optimizer knows their size.
    """
    struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )
