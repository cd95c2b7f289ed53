"""DuckDB SQL for the deterministic queries in ``recommendations``."""

from reeltally.plans.inputs import HOLDOUT_START
from reeltally.plans.inputs_sql import (
    MEMBERS,
    SCORE,
    SEEN,
    STATS,
    WATCHES,
    build_genre_ranks_sql,
    build_stats_sql,
)


def _build_top_genres_sql(ratings: str) -> str:
    return f"""(
        SELECT user_id, list(genre ORDER BY genre) AS wanted FROM {build_genre_ranks_sql(ratings)}
        WHERE position <= 3 GROUP BY user_id HAVING count(*) = 3)"""


def _build_recommendations_sql(ratings: str, stats: str = STATS) -> str:
    """Build SQL for the full ranked recommendation list of each user in ``ratings``."""
    return f"""(
        WITH tastes AS {_build_top_genres_sql(ratings)},
        offers AS MATERIALIZED (
            SELECT *, {SCORE} AS score FROM (SELECT DISTINCT wanted FROM tastes)
            JOIN {stats} ON list_has_all(string_split(genres, '|'), wanted))
        SELECT user_id,
               row_number() OVER (PARTITION BY user_id ORDER BY score DESC NULLS LAST, movie_id)
                   ::INTEGER AS position,
               movie_id, title, genres, year, avg_rating, watches, score
        FROM tastes JOIN offers USING (wanted) ANTI JOIN {ratings} USING (user_id, movie_id))"""


_TRAINING_RATINGS = (
    f"(FROM ratings WHERE rated_at IS NULL OR rated_at < {HOLDOUT_START})"
)

_COHORT_MOVIE_COUNTS = f"""(
    SELECT wanted, count(movie_id) AS matching, count(*) FILTER (watches > 0) AS matching_watched
    FROM (SELECT DISTINCT wanted FROM {_build_top_genres_sql("ratings")})
    LEFT JOIN {STATS} ON list_has_all(string_split(genres, '|'), wanted)
    GROUP BY wanted)"""

RECOMMEND_SQL = f"""
SELECT request_id, lists.*
FROM rec_requests
JOIN {_build_recommendations_sql("(FROM ratings SEMI JOIN rec_requests USING (user_id))")} lists USING (user_id)
"""

RECOMMEND_ALL_SQL = f"""
SELECT user_id, position, movie_id, avg_rating, watches, score
FROM {_build_recommendations_sql("ratings")} WHERE position <= 10
"""

# Treat each group as a single user. Use a surrogate key, since group IDs may not be positive.
RECOMMEND_FOR_GROUPS_SQL = f"""
WITH numbered AS (SELECT *, dense_rank() OVER (ORDER BY group_id) AS number FROM {MEMBERS}),
pooled AS (SELECT number AS user_id, movie_id, rating FROM numbered JOIN {WATCHES} USING (user_id))
SELECT group_id, position, movie_id, score
FROM {_build_recommendations_sql("pooled")}
JOIN (SELECT DISTINCT group_id, number FROM numbered) ON user_id = number
WHERE position <= 10
"""

RECOMMEND_POPULAR_SQL = f"""
WITH chart AS (
    SELECT movie_id, count(*) AS viewers,
           row_number() OVER (ORDER BY count(*) DESC, movie_id) AS place
    FROM {SEEN} GROUP BY movie_id)
SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY place)::INTEGER AS position,
       movie_id, viewers
FROM (SELECT user_id, count(*) AS n FROM {SEEN} GROUP BY user_id)
JOIN chart ON place <= n + 10
ANTI JOIN {SEEN} USING (user_id, movie_id)
QUALIFY position <= 10
"""

RECOMMENDATION_COVERAGE_SQL = f"""
SELECT user_id, coalesce(g.n, 0) AS genre_count, coalesce(s.matching, 0) AS matching,
       coalesce(l.n, 0) AS available,
       CASE WHEN genre_count < 3 THEN 'few_genres' WHEN s.matching = 0 THEN 'no_movie'
            WHEN available = 0 THEN 'all_watched' ELSE 'ok' END AS reason
FROM (SELECT DISTINCT user_id FROM {WATCHES})
LEFT JOIN (SELECT user_id, count(*) AS n FROM {build_genre_ranks_sql("ratings")} GROUP BY user_id) g
    USING (user_id)
LEFT JOIN (SELECT user_id, count(*) AS n FROM {_build_recommendations_sql("ratings")} GROUP BY user_id) l
    USING (user_id)
LEFT JOIN {_build_top_genres_sql("ratings")} USING (user_id)
LEFT JOIN {_COHORT_MOVIE_COUNTS} s USING (wanted)
"""

RECOMMENDATION_EXPOSURE_SQL = f"""
SELECT movie_id, s.watches, count(user_id) AS shown, count(*) FILTER (position = 1) AS shown_first,
       avg(position) AS mean_position,
       coalesce(count(user_id) / nullif(sum(count(user_id)) OVER (), 0), 0) AS share
FROM {STATS} s LEFT JOIN ({RECOMMEND_ALL_SQL}) USING (movie_id)
GROUP BY movie_id, s.watches
"""

RECOMMENDATION_BACKTEST_SQL = f"""
WITH earlier AS {_TRAINING_RATINGS},
lists AS (FROM {_build_recommendations_sql("earlier", build_stats_sql("earlier"))} WHERE position <= 10),
held AS (SELECT user_id, movie_id FROM {WATCHES} EXCEPT SELECT user_id, movie_id FROM earlier)
SELECT user_id, count(*) AS held_out, coalesce(any_value(n), 0)::INTEGER AS recommended,
       count(position)::INTEGER AS hits, min(position) AS first_hit
FROM held
LEFT JOIN lists USING (user_id, movie_id)
LEFT JOIN (SELECT user_id, count(*) AS n FROM lists GROUP BY user_id) USING (user_id)
WHERE user_id IN (SELECT user_id FROM earlier JOIN movies USING (movie_id))
GROUP BY user_id
"""

TASTE_COHORTS_SQL = f"""
SELECT array_to_string(wanted, '|') AS cohort, count(DISTINCT user_id) AS users,
       count(*) AS watches, matching, matching_watched
FROM {_build_top_genres_sql("ratings")} JOIN {WATCHES} USING (user_id) JOIN {_COHORT_MOVIE_COUNTS} USING (wanted)
GROUP BY ALL
"""
