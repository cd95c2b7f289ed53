"""DuckDB SQL for the queries in ``reports``, including ground truth for the estimates."""

from reeltally.plans.inputs_sql import (
    MONTH_START,
    IS_VALID_TIMESTAMP,
    SCORE,
    STATS,
    WATCHES,
    YEAR,
    build_latest_ratings_sql,
)

_MOVIE_GENRES = (
    "(SELECT DISTINCT movie_id, unnest(string_split(genres, '|')) AS genre FROM movies)"
)

MOVIE_AUDIENCE_SQL = f"""
SELECT movie_id, coalesce(sum(times_rated), 0)::BIGINT AS watches, count(user_id) AS viewers,
       coalesce(max(times_rated), 0) AS most_by_one_user, coalesce(avg(stars), 0) AS viewer_rating
FROM movies LEFT JOIN {build_latest_ratings_sql(WATCHES)} USING (movie_id)
GROUP BY movie_id
"""

DETECT_RATING_BURSTS_SQL = f"""
WITH dated AS (
    SELECT *, make_timestamp(rated_at * 1000000)::DATE AS day
    FROM {WATCHES} WHERE {IS_VALID_TIMESTAMP}),
days AS (SELECT movie_id, day, count(*) AS n FROM dated GROUP BY ALL HAVING n >= 5),
spikes AS (
    SELECT d.movie_id, d.day, count(p.day) AS prior_watches, avg(stars) AS prior_rating
    FROM days d LEFT JOIN dated p ON p.movie_id = d.movie_id AND d.day - p.day BETWEEN 1 AND 28
    GROUP BY d.movie_id, d.day, n HAVING 28 * n > 5 * prior_watches),
bursts AS (
    SELECT s.movie_id, s.day AS opens, min(e.day) AS closes, s.prior_watches, s.prior_rating
    FROM spikes s JOIN spikes e ON e.movie_id = s.movie_id AND e.day >= s.day
    WHERE NOT EXISTS (FROM spikes WHERE movie_id = s.movie_id AND day = s.day - 1)
      AND NOT EXISTS (FROM spikes WHERE movie_id = e.movie_id AND day = e.day + 1)
    GROUP BY ALL)
SELECT movie_id, opens::VARCHAR AS first_day, closes::VARCHAR AS last_day, count(*) AS watches,
       count(DISTINCT user_id) AS viewers, avg(stars) AS mean_rating, prior_watches, prior_rating
FROM bursts JOIN dated USING (movie_id) WHERE day BETWEEN opens AND closes GROUP BY ALL
"""

TOP_MOVIES_PER_GENRE_SQL = f"""
SELECT genre,
       row_number() OVER (PARTITION BY genre ORDER BY score DESC, movie_id)::INTEGER AS position,
       movie_id, title, avg_rating, watches, score
FROM (SELECT *, {SCORE} AS score FROM {STATS} WHERE watches > 0)
JOIN {_MOVIE_GENRES} USING (movie_id)
QUALIFY position <= 20
"""

GENRE_YEAR_SUMMARY_SQL = f"""
WITH years AS (SELECT movie_id, {YEAR} AS year FROM movies),
sets AS (
    SELECT 'genre_year' AS level, genre, year, movie_id
    FROM years JOIN {_MOVIE_GENRES} USING (movie_id)
    UNION ALL SELECT 'genre', genre, -1, movie_id FROM {_MOVIE_GENRES}
    UNION ALL SELECT 'year', '*', year, movie_id FROM years
    UNION ALL SELECT 'all', '*', -1, movie_id FROM movies)
SELECT level, genre, year, count(DISTINCT movie_id) AS movie_count, count(user_id) AS watches,
       count(DISTINCT user_id) AS viewers, avg(stars) AS mean_rating
FROM sets LEFT JOIN {WATCHES} USING (movie_id)
GROUP BY ALL
"""

MONTHLY_GENRE_TRENDS_SQL = f"""
WITH dated AS (SELECT *, {MONTH_START} AS start FROM {WATCHES} WHERE {IS_VALID_TIMESTAMP}),
totals AS (SELECT start, count(*) AS total FROM dated GROUP BY start),
monthly AS (
    SELECT genre, start, count(*) AS watches, count(DISTINCT user_id) AS viewers,
           avg(stars) AS mean_rating
    FROM dated JOIN {_MOVIE_GENRES} USING (movie_id) GROUP BY ALL)
SELECT m.genre, strftime(m.start, '%Y-%m') AS month, m.watches, m.viewers, m.mean_rating,
       m.watches / total AS share, m.watches - coalesce(p.watches, 0) AS change
FROM monthly m JOIN totals USING (start)
LEFT JOIN monthly p ON p.genre = m.genre AND p.start = m.start - INTERVAL 1 MONTH
"""

EXACT_GENRE_AUDIENCE_SQL = f"""
SELECT search_id, count(DISTINCT genre)::INTEGER AS genre_count, count(DISTINCT user_id) AS viewers
FROM catalog_searches LEFT JOIN {_MOVIE_GENRES} USING (genre) LEFT JOIN {WATCHES} USING (movie_id)
WHERE genre IS NOT NULL
GROUP BY search_id
"""

ACTIVITY_VALUES_SQL = f"""
SELECT 'watches_per_user' AS metric, count(*)::DOUBLE AS value FROM {WATCHES} GROUP BY user_id
UNION ALL SELECT 'watches_per_movie', watches FROM {STATS}
UNION ALL SELECT 'score', {SCORE} FROM {STATS} WHERE watches > 0
"""

VOTES_SQL = f"""
SELECT user_id, movie_id, rating, rated_at
FROM {build_latest_ratings_sql(f"(FROM {WATCHES} WHERE rating BETWEEN 0.5 AND 5)")}
"""

# Each movie's listed genres, and whether it has any ratings or tags to infer them from.
LISTED_GENRES_SQL = """
SELECT movie_id, unnest(list_distinct(string_split(coalesce(genres, ''), '|'))) AS genre,
       movie_id IN (
           SELECT movie_id FROM (FROM ratings UNION ALL BY NAME FROM movie_tags) WHERE user_id > 0
       ) IS TRUE AS has_evidence
FROM movies
"""
