"""DuckDB SQL for the queries in ``users``."""

from reeltally.plans.inputs_sql import MEMBERS, RANKS, STATS, WATCHES

RATINGS_OF_USERS_SQL = """
SELECT * FROM ratings WHERE user_id > 0 AND user_id IN (SELECT user_id FROM user_groups)
"""

WATCHED_MOVIES_SQL = f"""
SELECT group_id, movie_id, stars AS rating,
       string_agg(user_id::VARCHAR, ',' ORDER BY user_id) AS watchers, title, genres
FROM {MEMBERS} JOIN {WATCHES} USING (user_id)
GROUP BY group_id, movie_id, stars, title, genres
"""

WATCH_HISTORY_SQL = f"""
SELECT group_id, user_id, movie_id, stars AS rating, count(*) AS times
FROM {MEMBERS} JOIN {WATCHES} USING (user_id)
GROUP BY group_id, user_id, movie_id, stars
"""


def watch_summary_of(groups_sql: str) -> str:
    """Build SQL counting distinct movies and genres per group from (group_id, user_id) rows."""
    return f"""
    SELECT group_id, count(DISTINCT movie_id) AS movie_count, count(DISTINCT genre) AS genre_count
    FROM (SELECT group_id, movie_id, unnest(coalesce(pieces, [NULL])) AS genre
          FROM {groups_sql} LEFT JOIN {WATCHES} USING (user_id))
    GROUP BY group_id"""


WATCH_SUMMARY_SQL = watch_summary_of("user_groups")

UNWATCHED_MOVIES_SQL = f"""
SELECT u.user_id, s.*
FROM (SELECT DISTINCT user_id FROM rec_requests WHERE user_id > 0) u, {STATS} s
WHERE NOT EXISTS (FROM ratings r WHERE r.user_id = u.user_id AND r.movie_id = s.movie_id)
"""

USER_WATCH_PROFILES_SQL = f"""
SELECT user_id, count(*) AS watches, count(DISTINCT movie_id) AS movie_count,
       coalesce(any_value(n), 0) AS genre_count, avg(stars) AS mean_rating,
       min(rated_at) FILTER (rated_at > 0) AS first_rated_at,
       max(rated_at) FILTER (rated_at > 0) AS last_rated_at, any_value(best) AS top_genre
FROM {WATCHES}
LEFT JOIN (SELECT user_id, count(*) AS n, arg_min(genre, position) AS best
           FROM {RANKS} GROUP BY user_id) USING (user_id)
GROUP BY user_id
"""

USER_GENRE_COUNTS_SQL = f"SELECT user_id, genre, watch_count FROM {RANKS}"

FAVORITE_GENRES_SQL = f"SELECT * EXCLUDE (position) FROM {RANKS} WHERE genre_rank <= 5"

TOP_GENRES_SQL = (
    f"SELECT user_id, position, genre, watch_count FROM {RANKS} WHERE position <= 3"
)

USER_FAVORITES_SQL = f"""
SELECT group_id, f.* FROM {MEMBERS} JOIN ({FAVORITE_GENRES_SQL}) f USING (user_id)
"""

GROUP_FAVORITE_GENRES_SQL = f"""
SELECT group_id, genre, sum(r.watch_count)::BIGINT AS watch_count, count(*) AS members
FROM {MEMBERS} JOIN {RANKS} r USING (user_id)
GROUP BY group_id, genre
QUALIFY rank() OVER (PARTITION BY group_id ORDER BY sum(r.watch_count) DESC) = 1
"""
