"""Catalog searches. Terms are passed as a DataFrame, so one job handles any number of searches."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bit_get,
    col,
    collect_list,
    count,
    explode,
    isnotnull,
    lit,
    sequence,
    size,
    sort_array,
    struct,
    when,
)

from reeltally.functions.catalog import (
    normalize_title_without_year,
    distinct_genres,
    plain_title,
)
from reeltally.operators.ordering import result_count
from reeltally.operators.skew import skew_join, repartition_for_parallelism, tiled_join
from reeltally.sources.scratch import materialize


def _get_distinct_terms(requests: DataFrame, key: str, column: str) -> DataFrame:
    return requests.select(key, column).filter(col(column).isNotNull()).distinct()


def find_movies(stats: DataFrame, lookups: DataFrame) -> DataFrame:
    """Return the distinct movies that match each ``lookup_id`` by id or exact title."""
    title_matches = skew_join(
        _get_distinct_terms(lookups, "lookup_id", "title"),
        stats.select("movie_id", "title"),
        "title",
    )
    movie_ids = _get_distinct_terms(
        lookups.unionByName(title_matches), "lookup_id", "movie_id"
    )
    return skew_join(movie_ids, stats, "movie_id").select("lookup_id", *stats.columns)


def suggest_titles(stats: DataFrame, lookups: DataFrame) -> DataFrame:
    """Suggest a movie for each requested title (``asked``) that has no exact match.

    The suggestion is the most watched movie whose title matches when ignoring case and spacing,
    with or without its year. ``candidates`` counts all such movies; titles with none get no row.
    """
    title_variants = explode(
        array_distinct(array(plain_title(), normalize_title_without_year()))
    )
    best_matches = (
        stats.withColumn("spelling", title_variants)
        .filter(col("spelling") != "")
        .groupBy("spelling")
        .agg(
            F.min(struct(-col("watches"), "movie_id", "title")).alias("best"),
            count("*").alias("candidates"),
        )
    )
    known_titles = stats.select("title").distinct()
    unmatched = skew_join(
        _get_distinct_terms(lookups, "lookup_id", "title"),
        known_titles,
        "title",
        "left_anti",
    ).select("lookup_id", col("title").alias("asked"), plain_title().alias("spelling"))
    return skew_join(unmatched, best_matches, "spelling").select(
        "lookup_id", "asked", "best.movie_id", "best.title", "candidates"
    )


def movies_by_year(stats: DataFrame, searches: DataFrame) -> DataFrame:
    """Find movies from any ``release_year`` of each ``search_id``. Year 0 matches a missing year."""
    years = _get_distinct_terms(
        searches, "search_id", "release_year"
    ).withColumnRenamed("release_year", "year")
    return skew_join(stats, years, "year").select("search_id", *stats.columns)


def matching_genre_lists(movies: DataFrame, searches: DataFrame) -> DataFrame:
    """Count the genres ``matched`` per search and distinct ``genres`` string, omitting non-matches.

    Many movies share a genre list. Matching the lists first means that a movie with several
    requested genres is produced once, so the full result needs no shuffle to deduplicate it.
    """
    exploded_genres = (
        movies.select("genres")
        .distinct()
        .withColumn("genre", explode(distinct_genres()))
    )
    return (
        tiled_join(
            _get_distinct_terms(searches, "search_id", "genre"),
            exploded_genres,
            "genre",
        )
        .groupBy("search_id", "genres")
        .agg(count("*").alias("matched"))
    )


def movies_by_genre(stats: DataFrame, searches: DataFrame) -> DataFrame:
    """Find movies with any requested ``genre`` for each ``search_id``. Names must match exactly."""
    matches = matching_genre_lists(stats, searches)
    return skew_join(stats, matches, "genres").select("search_id", *stats.columns)


def _explode_subsets(df: DataFrame) -> DataFrame:
    """Explode each row into one row per non-empty, sorted ``subset`` of its ``names``."""
    subset_masks = sequence(lit(1), F.pow(2, size("names")).cast("int") - 1)
    subset = F.filter("names", lambda _, index: bit_get("pick", index) == 1)
    return (
        repartition_for_parallelism(
            df.withColumn("names", sort_array("names")), *df.columns
        )
        .withColumn("pick", explode(subset_masks))
        .withColumn("subset", subset)
        .drop("names", "pick")
    )


def count_by_genre(movies: DataFrame, searches: DataFrame) -> DataFrame:
    """Return the ``result_count`` of ``movies_by_genre`` for each ``search_id`` with a match.

    Most searches match a large share of all genre lists, so inclusion-exclusion replaces a direct
    join. Movies are counted per genre subset, and each search adds the counts of its odd-sized
    subsets and subtracts those of its even-sized ones. A search or list falls back to the direct
    join only if it would have more subsets than there are rows on the other side.
    """
    terms = _get_distinct_terms(searches, "search_id", "genre")
    search_genres = materialize(
        terms.groupBy("search_id").agg(collect_list("genre").alias("names"))
    )
    movie_counts = result_count(movies.filter(isnotnull("genres")), ["genres"])
    genre_lists = materialize(movie_counts.withColumn("names", distinct_genres()))
    is_short_search = size("names") < genre_lists.count().bit_length()
    is_short_list = size("names") < search_genres.count().bit_length()
    total = F.sum("result_count").alias("result_count")

    def join_directly(
        selected_searches: DataFrame, selected_lists: DataFrame
    ) -> DataFrame:
        selected_terms = selected_searches.withColumn("genre", explode("names"))
        matches = matching_genre_lists(selected_lists, selected_terms)
        return skew_join(matches, selected_lists, "genres").select(
            "search_id", "result_count"
        )

    subset_counts = (
        _explode_subsets(genre_lists.filter(is_short_list)).groupBy("subset").agg(total)
    )
    sign = when(size("subset") % 2 == 1, 1).otherwise(-1)
    return (
        skew_join(
            _explode_subsets(search_genres.filter(is_short_search)),
            subset_counts,
            "subset",
        )
        .select("search_id", (sign * col("result_count")).alias("result_count"))
        .union(
            join_directly(
                search_genres.filter(is_short_search),
                genre_lists.filter(~is_short_list),
            )
        )
        .union(join_directly(search_genres.filter(~is_short_search), genre_lists))
        .groupBy("search_id")
        .agg(total)
    )


def movies_with_all_genres(stats: DataFrame, searches: DataFrame) -> DataFrame:
    """Find movies with every requested genre, for each ``search_id`` that specifies genres."""
    required_counts = (
        _get_distinct_terms(searches, "search_id", "genre")
        .groupBy("search_id")
        .agg(count("*").alias("matched"))
    )
    full_matches = skew_join(
        matching_genre_lists(stats, searches), required_counts, ["search_id", "matched"]
    )
    return skew_join(stats, full_matches, "genres").select("search_id", *stats.columns)
