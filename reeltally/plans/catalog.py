"""Catalog queries: statistics, search, sorting and pagination."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc, lit

from reeltally.concurrency import run_concurrently
from reeltally.operators import catalog, ordering, search
from reeltally.plans.inputs import Inputs
from reeltally.sources.scratch import materialize

# Published sort orders for the movie list, as name -> (column, descending).
ORDERINGS = {
    "sort title": ("title", False),
    "sortd avg_rating": ("avg_rating", True),
    "sortd watches": ("watches", True),
}


def parse_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each movie's release year and its genres in listed order, one row per genre."""
    return catalog.parse_catalog(Inputs(spark, data_dir).movies)


def movie_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every rating with its movie's details, and a zero-filled row for each unrated movie."""
    inputs = Inputs(spark, data_dir)
    return catalog.movie_reviews(inputs.movies, inputs.ratings)


def movie_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every movie with its year, mean rating and watch count."""
    return Inputs(spark, data_dir).stats


def movie_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one record per movie with its statistics, external ids and top tags."""
    inputs = Inputs(spark, data_dir)
    return catalog.with_movie_details(
        inputs.stats, inputs.movie_links, inputs.movie_tags
    )


def find_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the movies matching each lookup by id or exact title."""
    inputs = Inputs(spark, data_dir)
    return search.find_movies(inputs.stats, inputs.movie_lookups)


def suggest_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest the most likely movie for each title lookup with no exact match."""
    inputs = Inputs(spark, data_dir)
    return search.suggest_titles(inputs.stats, inputs.movie_lookups)


def movies_by_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the movies matching any genre in each saved search."""
    inputs = Inputs(spark, data_dir)
    return search.movies_by_genre(inputs.stats, inputs.catalog_searches)


def movies_with_all_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the movies matching all genres in each saved search."""
    inputs = Inputs(spark, data_dir)
    return search.movies_with_all_genres(inputs.stats, inputs.catalog_searches)


def movies_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the movies matching any release year in each saved search."""
    inputs = Inputs(spark, data_dir)
    return search.movies_by_year(inputs.stats, inputs.catalog_searches)


def sort_movie_stats(
    spark: SparkSession,
    data_dir: str,
    orderings: dict[str, tuple[str, bool]] = ORDERINGS,
) -> DataFrame:
    """Return all movies with a row number for each ordering. Ties are broken by movie id."""
    stats = materialize(Inputs(spark, data_dir).stats)

    def apply_ordering(name: str) -> DataFrame:
        sort_keys = ordering.build_sort_keys(
            stats, *orderings[name], tie_break=["movie_id"]
        )
        numbered = ordering.add_row_number(stats, sort_keys)
        return numbered.select(lit(name).alias("ordering"), "row_no", *stats.columns)

    numbered_dfs = run_concurrently(
        spark, [partial(apply_ordering, name) for name in orderings]
    )
    return reduce(DataFrame.union, numbered_dfs)


def page_search_results(
    spark: SparkSession, data_dir: str, start: int = 21, size: int = 50
) -> DataFrame:
    """Return one page of each genre search, most watched first, numbered within its full result."""
    sort_keys = [desc("watches"), "movie_id"]
    return ordering.page(
        movies_by_genre(spark, data_dir), sort_keys, start, size, ["search_id"]
    )
