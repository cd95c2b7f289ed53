"""DuckDB SQL for the queries in ``updates``, fully recomputed from all rows."""

from reeltally.plans.inputs_sql import (
    ALL_RATINGS,
    YEAR,
    build_latest_ratings_sql,
    build_genre_ranks_sql,
    build_stats_sql,
)
from reeltally.plans.loading_sql import build_accepted_lines_sql
from reeltally.sources.schemas import (
    LINKS_CSV,
    MOVIES_CSV,
    RATINGS_CSV,
    TAGS_CSV,
    CsvLayout,
)

UPSERT_RATINGS_SQL = f"""
SELECT user_id, movie_id, n.rating, n.rated_at,
       CASE WHEN o.times_rated IS NULL THEN 'inserted'
            WHEN n.rating IS DISTINCT FROM o.rating OR n.rated_at IS DISTINCT FROM o.rated_at
                THEN 'updated'
            ELSE 'kept' END AS change
FROM {build_latest_ratings_sql(ALL_RATINGS)} n LEFT JOIN {build_latest_ratings_sql("ratings")} o USING (user_id, movie_id)
"""

MERGE_CATALOG_DELIVERY_SQL = f"""
WITH merged AS (
    SELECT movie_id, title, genres, {YEAR} AS year
    FROM (FROM {build_accepted_lines_sql(MOVIES_CSV)} UNION ALL BY NAME FROM movies)
    WHERE movie_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY movie_id ORDER BY line_id DESC NULLS LAST) = 1)
SELECT n.*,
       CASE WHEN o.movie_id IS NULL THEN 'inserted'
            WHEN n.title IS DISTINCT FROM o.title OR n.genres IS DISTINCT FROM o.genres
                THEN 'updated'
            ELSE 'kept' END AS change
FROM merged n LEFT JOIN movies o ON n.movie_id = o.movie_id
"""

REFRESH_MOVIE_STATS_SQL = f"""
SELECT movie_id, o.avg_rating AS old_avg_rating, o.watches AS old_watches, n.avg_rating, n.watches
FROM {build_stats_sql("ratings")} o JOIN {build_stats_sql(ALL_RATINGS)} n USING (movie_id)
"""

REFRESH_FAVORITES_SQL = f"""
SELECT user_id, genre, o.genre_rank AS old_rank, n.genre_rank AS new_rank,
       CASE WHEN old_rank IS NULL THEN 'entered' WHEN new_rank IS NULL THEN 'left'
            ELSE 'moved' END AS change
FROM (FROM {build_genre_ranks_sql("ratings")} WHERE genre_rank <= 5) o
FULL JOIN (FROM {build_genre_ranks_sql(ALL_RATINGS)} WHERE genre_rank <= 5) n USING (user_id, genre)
WHERE old_rank IS DISTINCT FROM new_rank
"""

_IS_ERASED = (
    "coalesce(user_id IN (SELECT user_id FROM user_groups WHERE user_id > 0), false)"
)

ERASE_USERS_SQL = f"""
SELECT movie_id,
       (SELECT count(*) FROM ratings WHERE movie_id = o.movie_id AND {_IS_ERASED})
           AS removed_ratings,
       (SELECT count(*) FROM movie_tags WHERE movie_id = o.movie_id AND {_IS_ERASED})
           AS removed_tags,
       o.avg_rating AS old_avg_rating, n.avg_rating, n.watches
FROM {build_stats_sql("ratings")} o
JOIN {build_stats_sql(f"(FROM ratings WHERE NOT {_IS_ERASED})")} n USING (movie_id)
"""


def _build_merged_input_sql(
    table: str, layout: CsvLayout, filter_clause: str = ""
) -> str:
    union_sql = (
        f"(FROM {build_accepted_lines_sql(layout)} UNION ALL BY NAME FROM {table})"
    )
    return f"SELECT * EXCLUDE (line_id) FROM {union_sql} {filter_clause}"


_LAST_PER_MOVIE = """WHERE movie_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY movie_id ORDER BY line_id DESC NULLS LAST) = 1"""

# The four input tables after the delivered lines are published.
DELIVERED_INPUTS_SQL = {
    "movies": _build_merged_input_sql("movies", MOVIES_CSV, _LAST_PER_MOVIE),
    "ratings": _build_merged_input_sql("ratings", RATINGS_CSV),
    "movie_tags": _build_merged_input_sql("movie_tags", TAGS_CSV),
    "movie_links": _build_merged_input_sql("movie_links", LINKS_CSV, _LAST_PER_MOVIE),
}
