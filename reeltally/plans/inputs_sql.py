"""DuckDB SQL fragments shared by the other ``*_sql`` modules."""

YEAR = (
    r"coalesce(try_cast(regexp_extract(title, '\(([0-9]{4})\) ?$', 1) AS INTEGER), 0)"
)

NORMALIZED_TITLE = "regexp_replace(trim(lower(title), ' '), ' +', ' ', 'g')"

SCORE = "CASE WHEN watches > 0 THEN round(avg_rating * log10(watches), 6) END"

IS_VALID_TIMESTAMP = "rated_at BETWEEN 1 AND 4102444800"

MONTH_START = "date_trunc('month', make_timestamp(rated_at * 1000000))"

ALL_RATINGS = "(FROM ratings UNION ALL FROM rating_updates)"


def build_watches_sql(ratings: str) -> str:
    """Build SQL joining valid users' ratings to movies. Null ratings default to 0 ``stars``."""
    return f"""(
        SELECT *, coalesce(rating, 0) AS stars, string_split(genres, '|') AS pieces
        FROM {ratings} JOIN movies USING (movie_id) WHERE user_id > 0)"""


def build_stats_sql(ratings: str) -> str:
    """Build SQL for per-movie rating statistics. The mean is rounded using integer arithmetic."""
    return f"""(
        SELECT movie_id, title, genres, {YEAR} AS year,
               coalesce(sign(total) * ((floor(abs(total) * 20)::HUGEINT // n + 1) // 2) / 10, 0)
                   ::DOUBLE AS avg_rating,
               coalesce(watches, 0) AS watches
        FROM movies LEFT JOIN (
            SELECT movie_id, count(*) AS n,
                   sum(coalesce(rating, 0)::VARCHAR::DECIMAL(38, 18)) AS total,
                   count(*) FILTER (user_id > 0) AS watches
            FROM {ratings} GROUP BY movie_id) USING (movie_id))"""


def build_genre_ranks_sql(ratings: str) -> str:
    """Build SQL for the watch count, rank and position of each user's genres."""
    return f"""(
        SELECT user_id, genre, count(*) AS watch_count,
               rank() OVER (PARTITION BY user_id ORDER BY count(*) DESC)::INTEGER AS genre_rank,
               row_number() OVER (PARTITION BY user_id ORDER BY count(*) DESC, genre)::INTEGER
                   AS position
        FROM (SELECT user_id, unnest(pieces) AS genre FROM {build_watches_sql(ratings)})
        GROUP BY user_id, genre)"""


def build_latest_ratings_sql(ratings: str) -> str:
    """Build SQL that deduplicates ratings to the latest row per valid user and movie."""
    return f"""(
        SELECT *, count(*) OVER (PARTITION BY user_id, movie_id) AS times_rated
        FROM {ratings} WHERE user_id > 0 AND movie_id IS NOT NULL
        QUALIFY row_number() OVER (
            PARTITION BY user_id, movie_id
            ORDER BY rated_at DESC NULLS LAST, rating DESC NULLS LAST) = 1)"""


WATCHES = build_watches_sql("ratings")
STATS = build_stats_sql("ratings")
RANKS = build_genre_ranks_sql("ratings")
SEEN = f"(SELECT DISTINCT user_id, movie_id FROM {WATCHES})"
MEMBERS = "(SELECT DISTINCT group_id, user_id FROM user_groups)"
