"""DuckDB SQL for the queries in ``loading``."""

from reeltally.plans.catalog_sql import MOVIE_REVIEWS_SQL
from reeltally.plans.inputs_sql import NORMALIZED_TITLE, STATS
from reeltally.plans.users_sql import FAVORITE_GENRES_SQL, USER_GENRE_COUNTS_SQL
from reeltally.sources.schemas import (
    LINKS_CSV,
    MOVIES_CSV,
    RATINGS_CSV,
    TAGS_CSV,
    CsvLayout,
)

_FIELD = '("(?:[^"]|"")*"|[^",]*)'
_NUMBERS = {"bigint": "-?[0-9]+", "double": r"-?[0-9]+(\.[0-9]+)?"}

# Non-empty lines with valid quoting, split into unquoted fields.
_SPLIT_LINES = f"""(
    SELECT *, [CASE WHEN f LIKE '"%' THEN replace(f[2:-2], '""', '"') ELSE f END
               FOR f IN regexp_extract_all(line_text || ',', '{_FIELD},', 1)] AS fields
    FROM csv_lines
    WHERE line_text <> '' AND regexp_full_match(line_text || ',', '({_FIELD},)+'))"""


def build_accepted_lines_sql(layout: CsvLayout) -> str:
    """Build SQL for the ``line_id`` and typed values of lines that conform to ``layout``."""
    columns = []
    conditions = [f"len(fields) = {len(layout.schema)}"]
    for position, field in enumerate(layout.schema, 1):
        raw_expr = f"nullif(fields[{position}], '')"
        type_name = field.dataType.simpleString()
        cast_expr = f"try_cast({raw_expr} AS {type_name})"
        columns.append(f"{cast_expr} AS {field.name}")
        if type_name in _NUMBERS:
            is_numeric = f"regexp_full_match({raw_expr}, '{_NUMBERS[type_name]}')"
            conditions.append(
                f"({raw_expr} IS NULL OR {is_numeric} AND {cast_expr} IS NOT NULL)"
            )
    return f"""(
        SELECT line_id, {", ".join(columns)} FROM {_SPLIT_LINES}
        WHERE file_kind = '{layout.kind}' AND line_text <> '{layout.header}'
          AND {" AND ".join(conditions)})"""


LOAD_MOVIES_CSV_SQL = (
    f"SELECT * EXCLUDE (line_id) FROM {build_accepted_lines_sql(MOVIES_CSV)}"
)
LOAD_RATINGS_CSV_SQL = (
    f"SELECT * EXCLUDE (line_id) FROM {build_accepted_lines_sql(RATINGS_CSV)}"
)
LOAD_TAGS_CSV_SQL = (
    f"SELECT * EXCLUDE (line_id) FROM {build_accepted_lines_sql(TAGS_CSV)}"
)
LOAD_LINKS_CSV_SQL = (
    f"SELECT * EXCLUDE (line_id) FROM {build_accepted_lines_sql(LINKS_CSV)}"
)

INFER_CSV_SCHEMAS_SQL = f"""
WITH lines AS {_SPLIT_LINES},
header AS (
    SELECT file_name, line_text, len(fields) AS width, unnest(fields) AS column_name,
           generate_subscripts(fields, 1)::INTEGER AS position
    FROM lines WHERE line_no = 1),
cells AS (
    SELECT h.file_name, position, column_name, nullif(fields[position], '') AS cell,
           regexp_full_match(cell, '{_NUMBERS["bigint"]}') AS whole
    FROM header h LEFT JOIN lines l
      ON l.file_name = h.file_name AND l.line_text <> h.line_text AND len(fields) = width)
SELECT file_name, position, column_name,
       CASE count(cell)
            WHEN 0 THEN 'string'
            WHEN count(try_cast(cell AS INTEGER)) FILTER (whole) THEN 'int'
            WHEN count(try_cast(cell AS BIGINT)) FILTER (whole) THEN 'bigint'
            WHEN count(*) FILTER (regexp_full_match(cell, '{_NUMBERS["double"]}')) THEN 'double'
            ELSE 'string' END AS inferred_type,
       count(cell) AS filled
FROM cells GROUP BY file_name, position, column_name
"""


def _build_table_summary_sql(
    name: str, table: str, user_col: str, movie_col: str, sum_col: str = "0"
) -> str:
    return f"""
    SELECT '{name}' AS table_name, count(*) AS row_count,
           count(DISTINCT {user_col}) FILTER ({user_col} > 0) AS users,
           count(DISTINCT {movie_col}) AS movie_count, coalesce(sum({sum_col}), 0)::BIGINT AS total
    FROM {table}"""


BUILD_DERIVED_TABLES_SQL = " UNION ALL ".join(
    _build_table_summary_sql(*table_spec)
    for table_spec in (
        ("movies", "movies", "NULL", "movie_id"),
        ("ratings", "ratings", "user_id", "movie_id"),
        ("movie_tags", "movie_tags", "user_id", "movie_id"),
        ("movie_links", "movie_links", "NULL", "movie_id"),
        ("movie_reviews", f"({MOVIE_REVIEWS_SQL})", "user_id", "movie_id"),
        ("movie_stats", STATS, "NULL", "movie_id", "watches"),
        (
            "user_genre_counts",
            f"({USER_GENRE_COUNTS_SQL})",
            "user_id",
            "NULL",
            "watch_count",
        ),
        (
            "favorite_genres",
            f"({FAVORITE_GENRES_SQL})",
            "user_id",
            "NULL",
            "watch_count",
        ),
    )
)

EXPORT_MOVIE_STATS_CSV_SQL = f"""
SELECT * REPLACE (nullif(title, '') AS title, nullif(genres, '') AS genres) FROM {STATS}
"""

VALIDATE_RATINGS_SQL = """
SELECT *,
       CASE WHEN user_id IS NULL OR user_id <= 0 THEN 'no_user'
            WHEN movie_id IS NULL OR movie_id NOT IN (SELECT movie_id FROM movies)
                THEN 'unknown_movie'
            WHEN rating IS NULL OR rating NOT IN (0.5, 1, 1.5, 2, 2.5, 3, 3.5, 4, 4.5, 5)
                THEN 'bad_rating'
            WHEN rated_at IS NULL OR rated_at <= 0 THEN 'bad_time'
            WHEN row_number() OVER (PARTITION BY user_id, movie_id, rating, rated_at) > 1
                THEN 'repeat' END AS reason
FROM ratings
QUALIFY reason IS NOT NULL
"""

_NO_USER = "user_id IS NULL OR user_id <= 0"
_IS_DUPLICATE = "row_number() OVER (PARTITION BY t) > 1"


def _build_not_exists_sql(table: str) -> str:
    return f"NOT EXISTS (FROM {table} other WHERE other.movie_id = t.movie_id)"


DATASET_INTEGRITY_REPORT_SQL = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, '{check_name}' AS check_name,
           count(*) FILTER (fails) AS failed, count(*) AS total
    FROM (SELECT {failure_condition} AS fails FROM {table} t)"""
    for table, check_name, failure_condition in (
        ("ratings", "no_user", _NO_USER),
        ("ratings", "unknown_movie", _build_not_exists_sql("movies")),
        ("ratings", "repeated_row", _IS_DUPLICATE),
        ("movie_tags", "no_user", _NO_USER),
        ("movie_tags", "unknown_movie", _build_not_exists_sql("movies")),
        ("movie_tags", "repeated_row", _IS_DUPLICATE),
        ("movie_links", "unknown_movie", _build_not_exists_sql("movies")),
        (
            "movie_links",
            "shared_imdb_id",
            "count(imdb_id) OVER (PARTITION BY imdb_id) > 1",
        ),
        (
            "movies",
            "no_year",
            r"title IS NULL OR NOT regexp_matches(title, '\([0-9]{4}\) ?$')",
        ),
        ("movies", "no_genres", "coalesce(genres, '') IN ('', '(no genres listed)')"),
        (
            "movies",
            "repeated_genre",
            "list_unique(split(genres, '|')) < len(split(genres, '|'))",
        ),
        ("movies", "unrated", _build_not_exists_sql("ratings")),
        ("movies", "no_link", _build_not_exists_sql("movie_links")),
    )
)

DUPLICATE_TITLES_SQL = f"""
SELECT movie_id, title, plain_title, count(*) OVER same AS entries, watches,
       (sum(watches) OVER same)::BIGINT AS total_watches,
       first_value(movie_id) OVER (same ORDER BY watches DESC, movie_id) AS main_movie_id
FROM (SELECT *, {NORMALIZED_TITLE} AS plain_title FROM {STATS})
WHERE plain_title <> ''
WINDOW same AS (PARTITION BY plain_title)
QUALIFY entries > 1
"""
