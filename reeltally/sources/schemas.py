"""Explicit schemas and CSV headers for the input tables."""

from dataclasses import dataclass

from pyspark.sql.types import (
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
TEXT = StringType()


def build_schema(**columns: DataType) -> StructType:
    """Build a schema of nullable columns. Unlike parsing a DDL string, this needs no session."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


MOVIES = build_schema(movie_id=LONG, title=TEXT, genres=TEXT)
RATINGS = build_schema(user_id=LONG, movie_id=LONG, rating=DOUBLE, rated_at=LONG)
MOVIE_TAGS = build_schema(user_id=LONG, movie_id=LONG, tag=TEXT, tagged_at=LONG)
MOVIE_LINKS = build_schema(movie_id=LONG, imdb_id=TEXT, tmdb_id=LONG)
CSV_LINES = build_schema(
    line_id=LONG, file_name=TEXT, file_kind=TEXT, line_no=INT, line_text=TEXT
)
TYPED_COMMANDS = build_schema(command_id=LONG, command_text=TEXT)
MOVIE_LOOKUPS = build_schema(lookup_id=LONG, movie_id=LONG, title=TEXT)
USER_GROUPS = build_schema(group_id=LONG, user_id=LONG)
USER_PAIRS = build_schema(pair_id=LONG, user_a=LONG, user_b=LONG)
CATALOG_SEARCHES = build_schema(search_id=LONG, genre=TEXT, release_year=INT)
REC_REQUESTS = build_schema(request_id=LONG, user_id=LONG)


@dataclass(frozen=True)
class CsvLayout:
    """The header line and target table schema for one kind of CSV file."""

    kind: str
    header: str
    schema: StructType

    @property
    def has_text(self) -> bool:
        """Whether any field is a string and could therefore contain a line break."""
        return any(field.dataType == TEXT for field in self.schema)

    @property
    def file_name(self) -> str:
        """The name of the file, or folder of part files, within a dataset."""
        return f"{self.kind}.csv"

    @property
    def file_schema(self) -> StructType:
        """The table schema with column names taken from the CSV header."""
        types = (field.dataType for field in self.schema)
        return build_schema(**dict(zip(self.header.split(","), types, strict=True)))


MOVIES_CSV = CsvLayout("movies", "movieId,title,genres", MOVIES)
RATINGS_CSV = CsvLayout("ratings", "userId,movieId,rating,timestamp", RATINGS)
TAGS_CSV = CsvLayout("tags", "userId,movieId,tag,timestamp", MOVIE_TAGS)
LINKS_CSV = CsvLayout("links", "movieId,imdbId,tmdbId", MOVIE_LINKS)

CSV_LAYOUTS = {
    layout.kind: layout for layout in (MOVIES_CSV, RATINGS_CSV, TAGS_CSV, LINKS_CSV)
}
