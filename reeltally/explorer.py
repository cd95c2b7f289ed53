"""Interactive query commands that handle one request at a time.

Each method wraps its arguments in a single-request DataFrame and calls the corresponding batch
operator, so single and batch requests always return consistent results.
"""

from collections import deque
from collections.abc import Callable, Iterable
from contextlib import ExitStack
from dataclasses import dataclass, replace
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

from reeltally.functions.commands import EXTRA_COMMA, OK
from reeltally.jobs.publishing import read_published
from reeltally.jobs.segmentation import SegmentStore
from reeltally.operators import compare, history, ordering, search, taste
from reeltally.operators.catalog import movie_stats
from reeltally.operators.commands import split_commands
from reeltally.operators.recommend import recommend
from reeltally.sources import schemas
from reeltally.sources.scratch import owned_by, new_work_path
from reeltally.sources.tables import literal_frame

READABLE_ANSWERS = 8

_REQUEST = 1


@dataclass(frozen=True)
class Answer:
    """A command result: its ``rows``, their sort ``order`` and a single-row ``summary``."""

    rows: DataFrame
    order: ordering.Order
    summary: DataFrame
    scratch: ExitStack | None = None

    def sorted_by(self, column: str, descending: bool = False) -> "Answer":
        """Return a copy sorted by ``column``, breaking ties with the current sort order."""
        return replace(
            self,
            order=ordering.build_sort_keys(self.rows, column, descending, self.order),
        )

    def page(self, start: int = 1, size: int = 50) -> DataFrame:
        """Return up to ``size`` sorted, numbered rows, beginning at row ``start`` (1-based)."""
        with owned_by(self.scratch):
            return ordering.sort_by(
                ordering.page(self.rows, self.order, start, size), "row_no"
            )


def _build_answer_with_count(rows: DataFrame, *order: str) -> Answer:
    return Answer(rows, order, ordering.result_count(rows))


def _request_scoped(command: Callable[..., Answer]) -> Callable[..., Answer]:
    """Scope a command's temporary tables to its result, evicting the oldest scope at capacity."""

    @wraps(command)
    def wrapper(explorer: "Explorer", *args: object, **kwargs: object) -> Answer:
        scratch = explorer._new_scratch()
        with owned_by(scratch):
            return replace(command(explorer, *args, **kwargs), scratch=scratch)

    return wrapper


class Explorer:
    """Runs query commands against a movie catalog and its ratings.

    Pass precomputed ``stats`` and ``counts`` to avoid recomputing them for each command.
    ``segments_folder`` persists the fitted segments across sessions. A result remains readable
    until ``READABLE_ANSWERS`` more commands have run, when its temporary tables are released.
    """

    def __init__(
        self,
        movies: DataFrame,
        ratings: DataFrame,
        segments_folder: str | None = None,
        stats: DataFrame | None = None,
        counts: DataFrame | None = None,
    ) -> None:
        self._spark = movies.sparkSession
        self._movies = movies
        self._ratings = ratings
        self._segments_folder = segments_folder
        self._stats = movie_stats(movies, ratings) if stats is None else stats
        self._counts = counts
        self._scratches: deque[ExitStack] = deque()

    @classmethod
    def from_published(
        cls, spark: SparkSession, folder: str, segments_folder: str | None = None
    ) -> "Explorer":
        """Create an explorer for the latest published version, using its segments by default."""
        tables = read_published(spark, folder)
        return cls(
            tables["movie_stats"].select(*schemas.MOVIES.names),
            tables["movie_reviews"].select(*schemas.RATINGS.names),
            segments_folder or tables.segments_folder,
            tables["movie_stats"],
            tables["user_genre_counts"],
        )

    @_request_scoped
    def all(self) -> Answer:
        """Return all movies with their rating statistics."""
        return _build_answer_with_count(self._stats, "movie_id")

    @_request_scoped
    def movie(self, *terms: int | str) -> Answer:
        """Look up movies by id or exact title."""
        rows = [
            (_REQUEST, None, t) if isinstance(t, str) else (_REQUEST, t, None)
            for t in terms
        ]
        lookup = literal_frame(self._spark, rows, schemas.MOVIE_LOOKUPS)
        return _build_answer_with_count(
            search.find_movies(self._stats, lookup).drop("lookup_id"), "movie_id"
        )

    @_request_scoped
    def genre(self, *genres: str, match_all: bool = False) -> Answer:
        """Return movies matching any of the genres, or all of them if ``match_all`` is set."""
        search_fn = (
            search.movies_with_all_genres if match_all else search.movies_by_genre
        )
        matches = search_fn(
            self._stats, self._search((genre, None) for genre in genres)
        )
        return _build_answer_with_count(matches.drop("search_id"), "movie_id")

    @_request_scoped
    def year(self, *years: int) -> Answer:
        """Return movies released in any of the given years."""
        matches = search.movies_by_year(
            self._stats, self._search((None, year) for year in years)
        )
        return _build_answer_with_count(matches.drop("search_id"), "movie_id")

    @_request_scoped
    def watch(self, *user_ids: int, by_rating: bool = True) -> Answer:
        """Return the users' watch history. The summary counts distinct movies and genres."""
        inputs = self._movies, self._ratings_of(user_ids), self._group(user_ids)
        rows = history.watched_movies(*inputs, by_rating).drop("group_id")
        return Answer(
            rows, rows.columns, history.watch_summary(*inputs).drop("group_id")
        )

    @_request_scoped
    def fav(self, *user_ids: int, pooled: bool = False) -> Answer:
        """Return favorite genres per user, or for the whole group if ``pooled`` is set."""
        counts = self._counts_of(user_ids)
        if pooled:
            group_favorites = taste.group_favorite_genres(counts, self._group(user_ids))
            return _build_answer_with_count(group_favorites.drop("group_id"), "genre")
        return _build_answer_with_count(
            taste.favorite_genres(counts), "user_id", "genre_rank", "genre"
        )

    @_request_scoped
    def comp(self, user_a: int, user_b: int, same_rating: bool = True) -> Answer:
        """Return movies both users rated, requiring equal ratings if ``same_rating`` is set.

        The summary includes their shared favorites.
        """
        if user_a == user_b:
            raise ValueError("A user cannot be compared with themself")
        pair = literal_frame(
            self._spark, [(_REQUEST, user_a, user_b)], schemas.USER_PAIRS
        )
        inputs = self._movies, self._ratings_of([user_a, user_b]), pair, same_rating
        rows = compare.shared_movies(*inputs).drop("pair_id")
        return Answer(
            rows, rows.columns, compare.compare_users(*inputs).drop("pair_id", "status")
        )

    @_request_scoped
    def rec(self, user_id: int, n_genres: int = taste.LEADING_GENRES) -> Answer:
        """Recommend every unwatched movie matching all of the user's top genres, in rank order."""
        request = literal_frame(
            self._spark, [(_REQUEST, user_id)], schemas.REC_REQUESTS
        )
        counts = self._counts_of([user_id])
        ratings = self._ratings_of([user_id])
        rows = recommend(self._stats, counts, ratings, request, n_genres)
        return _build_answer_with_count(rows.drop("request_id", "user_id"), "position")

    @_request_scoped
    def cluster(self, refresh: bool = False) -> Answer:
        """Return each user's taste segment, fitting and persisting the segments on first use."""
        self._segments_folder = self._segments_folder or new_work_path(
            self._spark, "segments"
        )
        store = SegmentStore(self._spark, self._segments_folder)
        result = store.load_or_compute(self._movies, self._ratings, refresh)
        return _build_answer_with_count(result.segments, "user_id")

    def ask(self, text: str) -> Answer:
        """Parse and run a command such as ``comp 7 41`` or ``movie 12, "Some Title (1999)"``."""
        command_df = literal_frame(
            self._spark, [(_REQUEST, text)], schemas.TYPED_COMMANDS
        )
        command = split_commands(command_df).first()
        if command.status != OK:
            message = (
                "Extra comma" if command.status == EXTRA_COMMA else "Invalid command"
            )
            raise ValueError(f"{message}: {text!r}")
        terms = command.terms
        if command.verb != "genre":
            terms = [
                term[1:-1] if term.startswith('"') else int(term) for term in terms
            ]
        return getattr(self, command.verb)(*terms)

    def _new_scratch(self) -> ExitStack:
        if len(self._scratches) == READABLE_ANSWERS:
            self._scratches.popleft().close()
        self._scratches.append(ExitStack())
        return self._scratches[-1]

    def _search(self, terms: Iterable[tuple[str | None, int | None]]) -> DataFrame:
        rows = [(_REQUEST, *term) for term in terms]
        return literal_frame(self._spark, rows, schemas.CATALOG_SEARCHES)

    def _group(self, user_ids: Iterable[int]) -> DataFrame:
        rows = [(_REQUEST, user_id) for user_id in user_ids]
        return literal_frame(self._spark, rows, schemas.USER_GROUPS)

    def _ratings_of(self, user_ids: Iterable[int]) -> DataFrame:
        """Filter ratings by literal user ids to enable predicate pushdown and file skipping."""
        return self._ratings.filter(self._ratings["user_id"].isin(*user_ids))

    def _counts_of(self, user_ids: Iterable[int]) -> DataFrame:
        if self._counts is None:
            return taste.user_genre_counts(self._movies, self._ratings_of(user_ids))
        return self._counts.filter(self._counts["user_id"].isin(*user_ids))
