"""DuckDB SQL for the queries in ``comparisons``."""

from reeltally.plans.inputs_sql import RANKS, SEEN, WATCHES, build_latest_ratings_sql

_DISTINCT_RATINGS = f"""(
    SELECT user_id, movie_id, stars, title, genres, list(user_id) AS ids
    FROM {WATCHES} GROUP BY ALL)"""


def build_shared_movies_sql(pairs: str) -> str:
    """Build SQL for the movies both users rated equally, per (pair_id, user_a, user_b) row."""
    return f"""
    SELECT pair_id, a.movie_id, a.stars AS rating,
           array_to_string(list_sort(a.ids || b.ids), ',') AS watchers, a.title, a.genres
    FROM {pairs}
    JOIN {_DISTINCT_RATINGS} a ON a.user_id = user_a
    JOIN {_DISTINCT_RATINGS} b ON b.user_id = user_b AND a.movie_id = b.movie_id AND a.stars = b.stars
    WHERE user_a <> user_b"""


SHARED_MOVIES_SQL = build_shared_movies_sql("user_pairs")

SHARED_FAVORITES_SQL = f"""
SELECT pair_id, a.genre, a.genre_rank AS rank_a, b.genre_rank AS rank_b
FROM user_pairs
JOIN {RANKS} a ON a.user_id = user_a
JOIN {RANKS} b ON b.user_id = user_b AND a.genre = b.genre
WHERE user_a <> user_b AND a.genre_rank <= 3 AND b.genre_rank <= 3
"""

COMPARE_USERS_SQL = f"""
SELECT pair_id, CASE WHEN user_a <> user_b THEN 'ok' ELSE 'invalid' END AS status,
       CASE WHEN status = 'ok' THEN coalesce(shared, 0) END AS shared_count,
       CASE WHEN status = 'ok' THEN coalesce(n, 0)::INTEGER END AS favorite_count,
       CASE WHEN status = 'ok' THEN coalesce(names, '') END AS shared_favorites
FROM user_pairs
LEFT JOIN (SELECT pair_id, count(*) AS shared FROM ({SHARED_MOVIES_SQL}) GROUP BY pair_id)
    USING (pair_id)
LEFT JOIN (SELECT pair_id, count(*) AS n, string_agg(genre, '|' ORDER BY genre) AS names
           FROM ({SHARED_FAVORITES_SQL}) GROUP BY pair_id) USING (pair_id)
"""

MOVIES_IN_COMMON_SQL = f"""
WITH latest AS {build_latest_ratings_sql(WATCHES)},
of_first AS MATERIALIZED (
    FROM user_pairs JOIN latest ON user_id = user_a WHERE user_a <> user_b)
SELECT pair_id, a.movie_id, a.title, a.genres, a.stars AS rating_a, b.stars AS rating_b
FROM of_first a JOIN latest b ON b.user_id = user_b AND a.movie_id = b.movie_id
"""

PAIR_RATING_AGREEMENT_SQL = f"""
WITH sizes AS (SELECT user_id, count(*) AS n FROM {SEEN} GROUP BY user_id),
common AS (
    SELECT pair_id, count(*) AS n, avg(abs(rating_a - rating_b)) AS mean_gap,
           CASE WHEN count(DISTINCT rating_a) > 1 AND count(DISTINCT rating_b) > 1
                THEN round(corr(rating_a, rating_b), 6) END AS correlation
    FROM ({MOVIES_IN_COMMON_SQL}) GROUP BY pair_id)
SELECT pair_id, coalesce(a.n, 0) AS movies_a, coalesce(b.n, 0) AS movies_b,
       coalesce(common.n, 0) AS in_common,
       coalesce(in_common / nullif(movies_a + movies_b - in_common, 0), 0) AS overlap,
       mean_gap, correlation
FROM user_pairs
LEFT JOIN common USING (pair_id)
LEFT JOIN sizes a ON a.user_id = user_a
LEFT JOIN sizes b ON b.user_id = user_b
WHERE user_a <> user_b
"""

CLOSEST_USERS_SQL = f"""
SELECT user_id,
       row_number() OVER (PARTITION BY user_id ORDER BY shared_count DESC, other_user_id)::INTEGER
           AS position,
       other_user_id, shared_count, in_common
FROM (SELECT a.user_id, b.user_id AS other_user_id,
             count(*) FILTER (a.stars = b.stars) AS shared_count,
             count(DISTINCT movie_id) AS in_common
      FROM {_DISTINCT_RATINGS} a JOIN {_DISTINCT_RATINGS} b USING (movie_id)
      WHERE a.user_id IN (SELECT user_id FROM rec_requests) AND a.user_id <> b.user_id
      GROUP BY ALL)
WHERE shared_count > 0
QUALIFY position <= 10
"""

SIMILAR_MOVIES_SQL = f"""
WITH seen AS (SELECT *, count(*) OVER (PARTITION BY movie_id) AS n FROM {SEEN})
SELECT movie_id,
       row_number() OVER (PARTITION BY movie_id ORDER BY similarity DESC, other_movie_id)::INTEGER
           AS position,
       other_movie_id, common_viewers, similarity
FROM (SELECT a.movie_id, b.movie_id AS other_movie_id, count(*) AS common_viewers,
             count(*) / (a.n + b.n - count(*)) AS similarity
      FROM seen a JOIN seen b USING (user_id)
      WHERE a.movie_id <> b.movie_id
      GROUP BY a.movie_id, b.movie_id, a.n, b.n)
WHERE common_viewers >= 3
QUALIFY position <= 10
"""

# Exact set of qualifying pairs; ``approx_similar_users`` may miss a few of them.
ALL_SIMILAR_USERS_SQL = f"""
WITH seen AS (SELECT *, count(*) OVER (PARTITION BY user_id) AS n FROM {SEEN} QUALIFY n >= 20)
SELECT a.user_id AS user_a, b.user_id AS user_b, count(*) AS in_common,
       count(*) / (a.n + b.n - count(*)) AS similarity
FROM seen a JOIN seen b USING (movie_id)
WHERE a.user_id < b.user_id
GROUP BY a.user_id, b.user_id, a.n, b.n
HAVING similarity >= 0.5
"""
