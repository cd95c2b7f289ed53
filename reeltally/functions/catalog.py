"""Column expressions for movie titles, genre lists and tags."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    coalesce,
    lit,
    lower,
    regexp_extract,
    regexp_like,
    regexp_replace,
    rtrim,
    sort_array,
    split,
    trim,
)

GENRE_SEPARATOR = "|"
NO_GENRES = "(no genres listed)"

# The standard catalog genres, followed by the placeholder for movies with no genre.
STANDARD_GENRES = (
    "Action",
    "Adventure",
    "Animation",
    "Children",
    "Comedy",
    "Crime",
    "Documentary",
    "Drama",
    "Fantasy",
    "Film-Noir",
    "Horror",
    "Musical",
    "Mystery",
    "Romance",
    "Sci-Fi",
    "Thriller",
    "War",
    "Western",
    NO_GENRES,
)

_YEAR_SUFFIX_PATTERN = r"\(([0-9]{4})\) ?\z"


def split_genres(genres: Column | str = "genres") -> Column:
    """Split a genre string verbatim, keeping duplicates and empty values. Null returns null."""
    return split(genres, rf"\{GENRE_SEPARATOR}")


def distinct_genres(genres: Column | str = "genres") -> Column:
    """Split a genre string into a deduplicated array."""
    return array_distinct(split_genres(genres))


def join_genres(genres: Column) -> Column:
    """Join a genre array in code point order, so equal sets produce identical strings."""
    return array_join(sort_array(genres), GENRE_SEPARATOR)


def has_year(title: Column | str = "title") -> Column:
    """Return whether the title ends in a release year, or false if the title is null."""
    return coalesce(regexp_like(title, lit(_YEAR_SUFFIX_PATTERN)), lit(False))


def extract_year(title: Column | str = "title") -> Column:
    """Extract the year from a ``(YYYY)`` suffix (one trailing space allowed), defaulting to 0."""
    return coalesce(
        regexp_extract(title, _YEAR_SUFFIX_PATTERN, 1).try_cast("int"), lit(0)
    )


def plain_title(title: Column | str = "title") -> Column:
    """Normalize a title by trimming it, collapsing repeated spaces and lowercasing it."""
    return lower(regexp_replace(trim(title), " {2,}", " "))


def normalize_title_without_year(title: Column | str = "title") -> Column:
    """Normalize a title with ``plain_title`` and strip its year suffix."""
    return rtrim(regexp_replace(plain_title(title), _YEAR_SUFFIX_PATTERN, ""))


def normalize_tag(tag: Column | str = "tag") -> Column:
    """Trim and lowercase a tag."""
    return lower(trim(tag))
