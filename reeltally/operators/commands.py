"""Validate and evaluate batches of text commands.

All commands with the same verb are evaluated together by joining to pre-aggregated counts. This
avoids building each command's full result set just to count it.
"""

from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_size,
    btrim,
    col,
    explode,
    get,
    lit,
    when,
    zeroifnull,
)

from reeltally.concurrency import run_concurrently
from reeltally.functions.commands import (
    OK,
    command_status,
    extract_command_terms,
    extract_command_verb,
)
from reeltally.operators.catalog import with_year
from reeltally.operators.compare import with_shared_count
from reeltally.operators.evaluation import recommendation_coverage
from reeltally.operators.history import watch_summary
from reeltally.operators.ordering import result_count
from reeltally.operators.search import count_by_genre
from reeltally.operators.skew import skew_join
from reeltally.operators.taste import favorite_genres, user_genre_counts
from reeltally.operators.watches import count_distinct_ratings, filter_by_users, watches
from reeltally.sources.scratch import materialize


def split_commands(commands: DataFrame) -> DataFrame:
    """Add each command's ``status`` and, for valid commands, the ``verb`` and ``terms`` array."""
    text = col("command_text")
    is_ok = col("status") == OK
    return commands.withColumn("status", command_status(text)).withColumns(
        {
            "verb": when(is_ok, extract_command_verb(text)),
            "terms": when(is_ok, extract_command_terms(text)),
        }
    )


def parse_commands(commands: DataFrame) -> DataFrame:
    """Flatten the output of ``split_commands``, with a term count and comma-separated terms."""
    return split_commands(commands).select(
        "command_id",
        "status",
        "verb",
        array_size("terms").alias("term_count"),
        array_join("terms", ",").alias("terms"),
    )


def _filter_by_verb(questions: DataFrame, verb: str) -> DataFrame:
    return questions.filter(col("verb") == verb)


def _explode_terms(
    questions: DataFrame, verb: str, column_name: str, data_type: str
) -> DataFrame:
    """Return the distinct (question, term) rows for a verb, with terms cast to ``data_type``."""
    terms = _filter_by_verb(questions, verb).select(
        "question", explode("terms").alias(column_name)
    )
    return terms.withColumn(
        column_name, col(column_name).try_cast(data_type)
    ).distinct()


def _count_term_matches(terms: DataFrame, df: DataFrame, join_key: str) -> DataFrame:
    """For each question, count the rows of ``df`` that match any of its terms."""
    return (
        skew_join(terms, result_count(df, [join_key]), join_key)
        .groupBy("question")
        .agg(F.sum("result_count").alias("result_count"))
    )


def _with_total_count(questions: DataFrame, df: DataFrame) -> DataFrame:
    return questions.select("question", result_count(df).scalar().alias("result_count"))


def _answer_cluster(
    questions: DataFrame, movies: DataFrame, ratings: DataFrame
) -> DataFrame:
    segmented_users = watches(movies.filter(col("genres").isNotNull()), ratings).select(
        "user_id"
    )
    return _with_total_count(
        _filter_by_verb(questions, "cluster"), segmented_users.distinct()
    )


def _answer_movie(questions: DataFrame, movies: DataFrame) -> DataFrame:
    terms = _explode_terms(questions, "movie", "term", "string")
    term = col("term")
    is_title = term.startswith('"')
    titles = terms.filter(is_title).select(
        "question", btrim(term, lit('"')).alias("title")
    )
    ids = terms.filter(~is_title).select(
        "question", term.try_cast("long").alias("movie_id")
    )
    id_matches = skew_join(ids.distinct(), movies, "movie_id")
    id_only_matches = id_matches.join(titles, ["question", "title"], "left_anti")
    return _count_term_matches(titles, movies, "title").union(
        result_count(id_only_matches, ["question"])
    )


def _answer_genre(questions: DataFrame, movies: DataFrame) -> DataFrame:
    searches = _explode_terms(questions, "genre", "genre", "string").toDF(
        "search_id", "genre"
    )
    return count_by_genre(movies, searches).withColumnRenamed("search_id", "question")


def _answer_fav(
    questions: DataFrame, movies: DataFrame, ratings: DataFrame
) -> DataFrame:
    users = _explode_terms(questions, "fav", "user_id", "long")
    favorites = favorite_genres(
        user_genre_counts(movies, filter_by_users(ratings, users))
    )
    return _count_term_matches(users, favorites, "user_id")


def _answer_watch(
    questions: DataFrame, movies: DataFrame, ratings: DataFrame
) -> DataFrame:
    groups = _explode_terms(questions, "watch", "user_id", "long").toDF(
        "group_id", "user_id"
    )
    return watch_summary(movies, ratings, groups).toDF(
        "question", "result_count", "genre_count"
    )


def _answer_comp(
    questions: DataFrame, movies: DataFrame, ratings: DataFrame
) -> DataFrame:
    user_a, user_b = (get("terms", index).try_cast("long") for index in (0, 1))
    pairs = _filter_by_verb(questions, "comp").select(
        "question", user_a.alias("user_a"), user_b.alias("user_b")
    )
    pair_counts = with_shared_count(
        materialize(count_distinct_ratings(movies, ratings)), pairs
    )
    return pair_counts.select("question", col("shared_count").alias("result_count"))


def _answer_rec(
    questions: DataFrame, movies: DataFrame, ratings: DataFrame
) -> DataFrame:
    users = _explode_terms(questions, "rec", "user_id", "long")
    coverage = recommendation_coverage(movies, filter_by_users(ratings, users))
    question_coverage = skew_join(users, coverage, "user_id")
    return question_coverage.select("question", col("available").alias("result_count"))


def _answer_user_commands(
    questions: DataFrame, movies: DataFrame, ratings: DataFrame
) -> list[DataFrame]:
    """Evaluate the verbs that take user ids, filtering ratings to those users in a single scan."""
    handlers = {
        "fav": _answer_fav,
        "watch": _answer_watch,
        "comp": _answer_comp,
        "rec": _answer_rec,
    }
    terms = questions.filter(col("verb").isin(*handlers)).select(
        explode("terms").alias("term")
    )
    user_ids = terms.select(col("term").try_cast("long").alias("user_id"))
    user_ratings = materialize(
        filter_by_users(ratings, user_ids).select("user_id", "movie_id", "rating")
    )
    tasks = [
        partial(handler, questions, movies, user_ratings)
        for handler in handlers.values()
    ]
    return run_concurrently(questions.sparkSession, tasks)


def answer_commands(
    movies: DataFrame, ratings: DataFrame, commands: DataFrame
) -> DataFrame:
    """Return each command's ``status`` and, for valid commands, its result count.

    ``watch`` reports distinct movie and genre counts; ``genre_count`` is null for other verbs.
    Commands are deduplicated by text into *questions*, each validated and evaluated once.
    """
    distinct_commands = commands.groupBy("command_text").agg(
        F.min("command_id").alias("question")
    )
    questions = materialize(split_commands(distinct_commands))
    verb_results = [
        _with_total_count(_filter_by_verb(questions, "all"), movies),
        _count_term_matches(
            _explode_terms(questions, "year", "year", "int"), with_year(movies), "year"
        ),
        _answer_movie(questions, movies),
        _answer_genre(questions, movies),
        _answer_cluster(questions, movies, ratings),
        *_answer_user_commands(questions, movies, ratings),
    ]
    totals = (
        reduce(
            lambda acc, df: acc.unionByName(df, allowMissingColumns=True), verb_results
        )
        .groupBy("question")
        .agg(
            F.sum("result_count").alias("results"), F.sum("genre_count").alias("genres")
        )
    )
    question_results = questions.join(totals, "question", "left")
    return skew_join(commands, question_results, "command_text").select(
        "command_id",
        "status",
        when(col("status") == OK, zeroifnull("results")).alias("result_count"),
        col("genres").alias("genre_count"),
    )
