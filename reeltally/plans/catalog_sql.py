"""DuckDB SQL for the queries in ``catalog``."""

from reeltally.plans.inputs_sql import NORMALIZED_TITLE, STATS, YEAR

PARSE_CATALOG_SQL = f"""
SELECT movie_id, title, {YEAR} AS year,
       generate_subscripts(string_split(genres, '|'), 1)::INTEGER AS position,
       unnest(string_split(genres, '|')) AS genre
FROM movies
UNION ALL
SELECT movie_id, title, {YEAR}, 0, NULL FROM movies WHERE genres IS NULL
"""

MOVIE_REVIEWS_SQL = f"""
SELECT movie_id, title, genres, {YEAR} AS year, coalesce(user_id, 0) AS user_id,
       coalesce(rating, 0) AS rating, coalesce(rated_at, 0) AS rated_at
FROM movies LEFT JOIN ratings USING (movie_id)
"""

MOVIE_STATS_SQL = f"SELECT * FROM {STATS}"

MOVIE_DETAILS_SQL = f"""
WITH votes AS (
    SELECT movie_id, lower(trim(tag, ' ')) AS plain, count(DISTINCT user_id) AS users
    FROM movie_tags WHERE user_id > 0 AND trim(tag, ' ') <> '' GROUP BY ALL),
tags AS (
    SELECT movie_id, count(*) AS n, list(plain ORDER BY users DESC, plain)[1:3] AS best
    FROM votes GROUP BY movie_id)
SELECT s.*, imdb_id, tmdb_id, coalesce(n, 0) AS tag_count,
       coalesce(array_to_string(best, '|'), '') AS top_tags
FROM {STATS} s LEFT JOIN movie_links USING (movie_id) LEFT JOIN tags USING (movie_id)
"""

FIND_MOVIES_SQL = f"""
SELECT lookup_id, s.* FROM movie_lookups l JOIN {STATS} s ON l.movie_id = s.movie_id
UNION
SELECT lookup_id, s.* FROM movie_lookups l JOIN {STATS} s ON l.title = s.title
"""

SUGGEST_TITLES_SQL = f"""
WITH spellings AS (
    SELECT DISTINCT movie_id, title, watches,
           unnest([plain, regexp_replace(plain, ' ?[(][0-9]{{4}}[)]$', '')]) AS spelling
    FROM (SELECT *, {NORMALIZED_TITLE} AS plain FROM {STATS})),
missed AS (
    SELECT DISTINCT lookup_id, title AS asked, {NORMALIZED_TITLE} AS spelling
    FROM movie_lookups ANTI JOIN movies USING (title))
SELECT lookup_id, asked, movie_id, title, count(*) OVER term AS candidates
FROM missed JOIN spellings USING (spelling)
WHERE spelling <> ''
WINDOW term AS (PARTITION BY lookup_id, asked)
QUALIFY row_number() OVER (term ORDER BY watches DESC, movie_id) = 1
"""

MOVIES_BY_GENRE_SQL = f"""
SELECT DISTINCT search_id, s.*
FROM catalog_searches JOIN {STATS} s ON list_contains(string_split(genres, '|'), genre)
"""

MOVIES_WITH_ALL_GENRES_SQL = f"""
SELECT search_id, s.*
FROM (SELECT search_id, list(genre) AS asked FROM catalog_searches
      WHERE genre IS NOT NULL GROUP BY search_id)
JOIN {STATS} s ON list_has_all(string_split(genres, '|'), asked)
"""

MOVIES_BY_YEAR_SQL = f"""
SELECT DISTINCT search_id, s.* FROM catalog_searches JOIN {STATS} s ON year = release_year
"""

SORT_MOVIE_STATS_SQL = f"""
WITH stats AS {STATS}
SELECT 'sort title' AS ordering,
       row_number() OVER (ORDER BY title NULLS FIRST, movie_id) AS row_no, * FROM stats
UNION ALL
SELECT 'sortd avg_rating', row_number() OVER (ORDER BY avg_rating DESC, movie_id), * FROM stats
UNION ALL
SELECT 'sortd watches', row_number() OVER (ORDER BY watches DESC, movie_id), * FROM stats
"""

PAGE_SEARCH_RESULTS_SQL = f"""
SELECT search_id,
       row_number() OVER (PARTITION BY search_id ORDER BY watches DESC, movie_id) AS row_no,
       * EXCLUDE (search_id)
FROM ({MOVIES_BY_GENRE_SQL})
QUALIFY row_no BETWEEN 21 AND 70
"""
