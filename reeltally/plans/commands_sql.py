"""DuckDB SQL for the queries in ``commands``."""

from reeltally.plans.comparisons_sql import build_shared_movies_sql
from reeltally.plans.inputs_sql import STATS
from reeltally.plans.recommendations_sql import RECOMMENDATION_COVERAGE_SQL
from reeltally.plans.users_sql import FAVORITE_GENRES_SQL, watch_summary_of

# Append a trailing comma to the arguments so that every list item matches the same pattern.
_PARSED = """(
    SELECT command_id, split_part(command_text, ' ', 1) AS word,
           command_text[length(word) + 1:] || ',' AS rest,
           CASE WHEN word IN ('all', 'cluster') THEN regexp_full_match(rest, ' *,')
                WHEN word = 'rec' THEN regexp_full_match(rest, ' +[0-9]{1,18} *,')
                WHEN word = 'comp' THEN regexp_full_match(rest, '( +[0-9]{1,18}){2} *,')
                WHEN word IN ('watch', 'fav') THEN regexp_full_match(rest, '( *[0-9]{1,18} *,)+')
                WHEN word = 'year' THEN regexp_full_match(rest, '( *[0-9]{4} *,)+')
                WHEN word = 'genre' THEN regexp_full_match(rest, '( *[^, ][^,]*,)+')
                WHEN word = 'movie' THEN regexp_full_match(rest, '( *([0-9]{1,18}|"[^"]+") *,)+')
                ELSE false END AS fits,
           CASE WHEN word = 'genre' THEN [trim(t, ' ') FOR t IN string_split(rest, ',')[:-2]]
                ELSE regexp_extract_all(rest, '"[^"]+"|[0-9]+') END AS args,
           CASE WHEN regexp_matches(command_text, ', *$') THEN 'extra_comma'
                WHEN word = 'comp' AND try_cast(args[1] AS BIGINT) = try_cast(args[2] AS BIGINT)
                    THEN 'invalid'
                WHEN fits THEN 'ok' ELSE 'invalid' END AS status
    FROM typed_commands)"""

PARSE_COMMANDS_SQL = f"""
SELECT command_id, status, CASE WHEN status = 'ok' THEN word END AS verb,
       CASE WHEN status = 'ok' THEN len(args)::INTEGER END AS term_count,
       CASE WHEN status = 'ok' THEN coalesce(array_to_string(args, ','), '') END AS terms
FROM {_PARSED}
"""

ANSWER_COMMANDS_SQL = f"""
WITH parsed AS {_PARSED},
valid AS (FROM parsed WHERE status = 'ok'),
terms AS (
    SELECT *, try_cast(term AS BIGINT) AS number
    FROM (SELECT command_id, word, unnest(args) AS term FROM valid)),
favorites AS ({FAVORITE_GENRES_SQL}),
pairs AS (
    SELECT command_id AS pair_id, try_cast(args[1] AS BIGINT) AS user_a,
           try_cast(args[2] AS BIGINT) AS user_b
    FROM valid WHERE word = 'comp'),
lists AS (SELECT command_id AS group_id, number AS user_id FROM terms WHERE word = 'watch'),
found AS (
    SELECT command_id, movie_id FROM terms JOIN movies ON movie_id = number WHERE word = 'movie'
    UNION
    SELECT command_id, movie_id FROM terms JOIN movies ON term = '"' || title || '"'
    WHERE word = 'movie'
    UNION
    SELECT command_id, movie_id FROM terms JOIN {STATS} ON year = number WHERE word = 'year'
    UNION
    SELECT command_id, movie_id
    FROM terms JOIN movies ON list_contains(string_split(genres, '|'), term) WHERE word = 'genre'),
sizes AS (
    SELECT command_id, count(*) AS n FROM found GROUP BY command_id
    UNION ALL
    SELECT command_id, count(DISTINCT (user_id, genre))
    FROM terms JOIN favorites ON user_id = number WHERE word = 'fav' GROUP BY command_id
    UNION ALL
    SELECT pair_id, count(*) FROM ({build_shared_movies_sql("pairs")}) GROUP BY pair_id
    UNION ALL
    SELECT command_id, available
    FROM terms JOIN ({RECOMMENDATION_COVERAGE_SQL}) ON user_id = number WHERE word = 'rec')
SELECT command_id, status,
       CASE WHEN status <> 'ok' THEN NULL
            WHEN word = 'all' THEN (SELECT count(*) FROM movies)
            WHEN word = 'cluster' THEN (SELECT count(DISTINCT user_id) FROM favorites)
            ELSE coalesce(movie_count, n, 0) END AS result_count,
       genre_count
FROM parsed
LEFT JOIN sizes USING (command_id)
LEFT JOIN ({watch_summary_of("lists")}) ON group_id = command_id
"""
