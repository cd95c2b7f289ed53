"""DuckDB SQL for the queries in ``segments`` that do not require model fitting."""

from reeltally.functions.catalog import STANDARD_GENRES
from reeltally.models.vectors import make_genre_column_names
from reeltally.plans.users_sql import FAVORITE_GENRES_SQL

_CELLS = f"""(
    WITH favorites AS ({FAVORITE_GENRES_SQL})
    SELECT user_id, genre, coalesce(genre_rank, 6) AS cell
    FROM (SELECT DISTINCT user_id FROM favorites)
    CROSS JOIN (SELECT DISTINCT genre FROM favorites)
    LEFT JOIN favorites USING (user_id, genre))"""

_RANK_COLUMNS = ", ".join(
    f"coalesce(min(genre_rank) FILTER (genre = '{genre}'), 6) AS {column_name}"
    for genre, column_name in zip(
        STANDARD_GENRES, make_genre_column_names(STANDARD_GENRES)
    )
)

GENRE_RANK_MATRIX_SQL = f"""
SELECT user_id, {_RANK_COLUMNS} FROM ({FAVORITE_GENRES_SQL}) GROUP BY user_id
"""

TASTE_VECTORS_SQL = f"""
SELECT user_id, count(*)::INTEGER AS dimensions,
       string_agg(cell::VARCHAR, ',' ORDER BY genre) AS cells
FROM {_CELLS} GROUP BY user_id
"""

STANDARDIZE_VECTORS_SQL = f"""
SELECT *, coalesce(cell / nullif(stddev_samp(cell) OVER (PARTITION BY genre), 0), 0) AS value
FROM {_CELLS}
"""
