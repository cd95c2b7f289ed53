"""DuckDB SQL for the final results of the queries in ``streams`` once all input is processed."""

from reeltally.plans.inputs_sql import (
    MONTH_START,
    IS_VALID_TIMESTAMP,
    SCORE,
    STATS,
    WATCHES,
    build_latest_ratings_sql,
)
from reeltally.plans.recommendations_sql import RECOMMEND_ALL_SQL
from reeltally.plans.users_sql import FAVORITE_GENRES_SQL

STREAM_INGEST_RATINGS_SQL = f"""
SELECT DISTINCT *,
       CASE WHEN {IS_VALID_TIMESTAMP} THEN strftime({MONTH_START}, '%Y-%m') ELSE 'unknown' END AS month
FROM ratings
"""

STREAM_LATEST_RATINGS_SQL = f"SELECT * FROM {build_latest_ratings_sql('ratings')}"

STREAM_RATING_SESSIONS_SQL = f"""
WITH paused AS (
    SELECT *, rated_at - lag(rated_at) OVER (PARTITION BY user_id ORDER BY rated_at) AS pause
    FROM ratings WHERE user_id > 0 AND {IS_VALID_TIMESTAMP}),
numbered AS (
    SELECT *,
           count(*) FILTER (pause > 1800) OVER (PARTITION BY user_id ORDER BY rated_at) AS sitting
    FROM paused)
SELECT user_id, min(rated_at) AS started_at, max(rated_at) AS ended_at, count(*) AS rating_count,
       count(DISTINCT movie_id) AS movie_count, avg(coalesce(rating, 0)) AS mean_rating
FROM numbered GROUP BY user_id, sitting
"""

STREAM_MOVIE_STATS_SQL = (
    f"SELECT movie_id, avg_rating, watches, {SCORE} AS score FROM {STATS}"
)

STREAM_FAVORITE_GENRES_SQL = FAVORITE_GENRES_SQL

STREAM_TRENDING_MOVIES_SQL = f"""
SELECT period_start,
       row_number() OVER (PARTITION BY period_start ORDER BY count(*) DESC, movie_id)::INTEGER
           AS position,
       movie_id, count(*) AS watches, avg(stars) AS mean_rating
FROM (SELECT movie_id, stars, (rated_at // 604800 - unnest([0, 1, 2, 3])) * 604800 AS period_start
      FROM {WATCHES} WHERE {IS_VALID_TIMESTAMP})
GROUP BY period_start, movie_id
QUALIFY position <= 10
"""

STREAM_RECOMMEND_REQUESTS_SQL = f"""
SELECT command_id, user_id, position, movie_id, score
FROM typed_commands JOIN ({RECOMMEND_ALL_SQL})
  ON user_id = try_cast(regexp_extract(command_text, '^rec +([0-9]{{1,18}}) *$', 1) AS BIGINT)
"""
