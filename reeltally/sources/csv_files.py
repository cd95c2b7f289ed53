"""Lossless reading and writing of CSV files and folders with headers."""

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    isnull,
    lit,
    min_by,
    monotonically_increasing_id,
    replace,
    struct,
)
from pyspark.sql.types import StructType

from reeltally.sources import filesystem
from reeltally.sources.schemas import (
    CSV_LAYOUTS,
    LINKS_CSV,
    MOVIES_CSV,
    RATINGS_CSV,
    TAGS_CSV,
    TEXT,
    CsvLayout,
)
from reeltally.sources.scratch import materialize

MALFORMED_LINE = "malformed_line"

# Quotes are escaped by doubling, backslashes are literal and surrounding whitespace is preserved.
_DIALECT = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Spark always reads an unquoted empty field as null, but preserves a quoted empty string only if
# ``nullValue`` is non-empty. These code points are Unicode noncharacters, reserved for such use.
_UNUSED_NULL_MARKER = chr(0xFDD0) + chr(0xFDD1)

# Limit the file size, because a multiline CSV file is not splittable and is read by one task.
ROWS_PER_FILE = 2_000_000


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | None,
    *,
    multiline: bool = False,
    keep_empty_text: bool = False,
    mark_malformed: bool = False,
) -> DataFrame:
    """Read a CSV file or folder, failing if a header does not match the schema.

    Without a schema, types are inferred in an extra pass. ``multiline`` allows line breaks in
    quoted fields, but makes files unsplittable. ``keep_empty_text`` reads ``""`` as an empty
    string instead of null. A malformed record also fails the read, unless ``mark_malformed`` is
    set to capture its raw text in the ``malformed_line`` column; see ``split_malformed_rows``.
    """
    if mark_malformed:
        schema = StructType(list(schema)).add(MALFORMED_LINE, TEXT)
    return spark.read.csv(
        path,
        schema=schema,
        inferSchema=schema is None,
        enforceSchema=False,
        mode="PERMISSIVE" if mark_malformed else "FAILFAST",
        columnNameOfCorruptRecord=MALFORMED_LINE,
        multiLine=multiline,
        nullValue=_UNUSED_NULL_MARKER if keep_empty_text else "",
        **_DIALECT,
    )


def write_csv(df: DataFrame, path: str, *, overwrite: bool = False) -> None:
    """Write a CSV folder with a header in every file.

    Fails if the folder exists, unless ``overwrite`` is set. An overwrite is staged and moved into
    place only when complete, and the old folder is backed up as ``<path>.replaced-<id>``.
    """
    spark = df.sparkSession
    writer = df.write.options(maxRecordsPerFile=ROWS_PER_FILE, **_DIALECT)
    if not filesystem.exists(spark, path):
        writer.csv(path)
        return
    if not overwrite:
        raise FileExistsError(f"{path} exists and overwriting was not asked for")
    base_path = path.rstrip("/")
    attempt_id = uuid.uuid4().hex[:8]
    writer.csv(f"{base_path}.incoming-{attempt_id}")
    filesystem.rename(spark, base_path, f"{base_path}.replaced-{attempt_id}")
    filesystem.rename(spark, f"{base_path}.incoming-{attempt_id}", base_path)


def scan(
    spark: SparkSession,
    path: str,
    layout: CsvLayout,
    *,
    infer_schema: bool = False,
    line_breaks: bool = False,
    mark_malformed: bool = False,
) -> DataFrame:
    """Read CSV files with the given layout and rename the columns to match its table schema.

    Set ``line_breaks`` if text fields may span lines. Numeric-only files remain splittable.
    """
    df = read_csv(
        spark,
        path,
        None if infer_schema else layout.file_schema,
        multiline=line_breaks and layout.has_text,
        keep_empty_text=True,
        mark_malformed=mark_malformed,
    )
    extra_cols = [MALFORMED_LINE] if mark_malformed else []
    return df.select(*layout.file_schema.names, *extra_cols).toDF(
        *layout.schema.names, *extra_cols
    )


def scan_movies(spark: SparkSession, path: str, **options: bool) -> DataFrame:
    """Read ``movieId,title,genres`` files. The options are those of ``scan``."""
    return scan(spark, path, MOVIES_CSV, **options)


def scan_ratings(spark: SparkSession, path: str, **options: bool) -> DataFrame:
    """Read ``userId,movieId,rating,timestamp`` files. The options are those of ``scan``."""
    return scan(spark, path, RATINGS_CSV, **options)


def scan_tags(spark: SparkSession, path: str, **options: bool) -> DataFrame:
    """Read ``userId,movieId,tag,timestamp`` files. The options are those of ``scan``."""
    return scan(spark, path, TAGS_CSV, **options)


def scan_links(spark: SparkSession, path: str, **options: bool) -> DataFrame:
    """Read ``movieId,imdbId,tmdbId`` files. The declared schema keeps leading zeros."""
    return scan(spark, path, LINKS_CSV, **options)


def split_malformed_rows(marked: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split a DataFrame read with ``mark_malformed`` into valid rows and malformed lines.

    The rows are materialized first, because Spark validates only the columns that a query uses.
    """
    parsed = materialize(marked)
    is_valid = isnull(MALFORMED_LINE)
    return (
        parsed.filter(is_valid).drop(MALFORMED_LINE),
        parsed.select(MALFORMED_LINE).dropna(),
    )


def read_lines(spark: SparkSession, path: str, layout: CsvLayout) -> DataFrame:
    """Read the raw lines of the files at ``path`` as ``file_name`` and ``line_text``.

    Fields are parsed by position, so a file that does not start with the layout's header fails.
    """
    return _read_numbered_lines(spark, [path], layout).drop("line_id")


def read_delivery(spark: SparkSession, folder: str) -> DataFrame:
    """Read raw lines, like ``read_lines``, from files or folders prefixed with a ``file_kind``.

    ``line_id`` orders the lines by file and then by position within the file.
    """
    names = filesystem.list_names(spark, folder)
    dfs = []
    for kind, layout in CSV_LAYOUTS.items():
        if paths := [f"{folder}/{name}" for name in names if name.startswith(kind)]:
            dfs.append(
                _read_numbered_lines(spark, paths, layout).withColumn(
                    "file_kind", lit(kind)
                )
            )
    if not dfs:
        raise FileNotFoundError(
            f"No name in {folder} starts with {', '.join(CSV_LAYOUTS)}"
        )
    return reduce(DataFrame.union, dfs)


def _read_numbered_lines(
    spark: SparkSession, paths: list[str], layout: CsvLayout
) -> DataFrame:
    row_id = monotonically_increasing_id().alias("serial")
    lines = spark.read.text(paths).select(
        struct("_metadata.file_path", "_metadata.file_block_start", row_id).alias(
            "line_id"
        ),
        "_metadata.file_name",
        col("value").alias("line_text"),
    )
    mismatch = (
        lines.filter(col("line_text") != "")
        .groupBy("line_id.file_path")
        .agg(min_by("line_text", "line_id").alias("header"))
        .filter(replace("header", lit('"')) != layout.header)
        .first()
    )
    if mismatch:
        raise ValueError(
            f"{mismatch.file_path} is headed {mismatch.header!r}, not {layout.header!r}"
        )
    return lines
