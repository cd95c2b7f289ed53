"""Parsing, validation and schema inference for raw CSV lines in a ``line_text`` column.

Lines are validated independently, so a large file can be partitioned like any other table.
"""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    col,
    count,
    explode,
    get,
    lit,
    min_by,
    posexplode,
    when,
    zeroifnull,
)

from reeltally.functions.csv_text import parse_value, split_fields, unescape_quotes
from reeltally.operators.skew import skew_join
from reeltally.sources.schemas import DOUBLE, INT, LONG, TEXT, CsvLayout

ACCEPTED = "accepted"
SKIPPED = "skipped"

# Candidate types for schema inference, narrowest first.
_TYPE_WIDENING_ORDER = (INT, LONG, DOUBLE, TEXT)


def is_skipped(layout: CsvLayout) -> Column:
    """Check whether a line is empty or matches the layout's header, anywhere in the file."""
    return col("line_text").isin("", layout.header)


def validate_lines(lines: DataFrame, layout: CsvLayout) -> DataFrame:
    """Add the layout's typed columns and a validation ``outcome`` to every line.

    The outcome is ``accepted``, ``skipped`` for headers and empty lines, or a rejection reason:
    ``broken_quoting``, ``field_count`` or ``unreadable_number``.
    """
    line = col("line_text")
    raw_columns = {
        f"_{name}": unescape_quotes(get("_fields", i))
        for i, name in enumerate(layout.schema.names)
    }
    typed_columns = {
        field.name: parse_value(col(raw_name), field.dataType)
        for raw_name, field in zip(raw_columns, layout.schema)
    }
    parse_failures = [
        (col(raw_name) != "") & col(name).isNull()
        for raw_name, name in zip(raw_columns, typed_columns)
    ]
    outcome = (
        when(is_skipped(layout), SKIPPED)
        .when(col("_fields").isNull(), "broken_quoting")
        .when(array_size("_fields") != len(layout.schema), "field_count")
        .when(reduce(or_, parse_failures), "unreadable_number")
        .otherwise(ACCEPTED)
    )
    # Wrap the split in a generator (explode) so that Spark does not re-evaluate it in every
    # downstream filter on the outcome.
    return (
        lines.withColumn("_fields", explode(array(split_fields(line))))
        .withColumns(raw_columns)
        .withColumns(typed_columns)
        .select(*lines.columns, *typed_columns, outcome.alias("outcome"))
    )


def _narrowest_type_index(text: Column) -> Column:
    """Return the index of the narrowest type the text parses as, or null for empty text."""
    type_checks = (
        parse_value(text, data_type).isNotNull() for data_type in _TYPE_WIDENING_ORDER
    )
    return coalesce(
        *(when(can_parse, index) for index, can_parse in enumerate(type_checks))
    )


def infer_schemas(lines: DataFrame) -> DataFrame:
    """Infer the narrowest type that fits all values for each ``file_name`` and header field.

    The header is the line with ``line_no`` 1. Repeated headers, malformed lines and empty fields
    are ignored; ``filled`` counts the remaining values.
    """
    line = col("line_text")
    headers = (
        lines.filter(col("line_no") == 1)
        .groupBy("file_name")
        .agg(min_by(line, "line_id").alias("header"))
        .withColumn("names", split_fields(col("header")))
        .filter(col("header") != "")
    )
    valid_fields = when(array_size("fields") == array_size("names"), col("fields"))
    column_stats = (
        skew_join(lines, headers, "file_name")
        .filter(line != col("header"))
        .withColumn("fields", split_fields(line))
        .select("file_name", posexplode(valid_fields).alias("index", "field"))
        .withColumn("field", unescape_quotes(col("field")))
        .withColumn("type", _narrowest_type_index(col("field")))
        .groupBy("file_name", "index")
        .agg(F.max("type").alias("type"), count("type").alias("filled"))
    )
    type_names = lit([data_type.simpleString() for data_type in _TYPE_WIDENING_ORDER])
    return (
        headers.select("file_name", posexplode("names").alias("index", "name"))
        .join(column_stats, ["file_name", "index"], "left")
        .select(
            "file_name",
            (col("index") + 1).alias("position"),
            unescape_quotes(col("name")).alias("column_name"),
            coalesce(get(type_names, "type"), lit("string")).alias("inferred_type"),
            zeroifnull("filled").alias("filled"),
        )
    )
