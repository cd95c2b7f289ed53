"""Tests that CSV round trips are lossless and that loading accounts for every line."""

import csv
import io
from itertools import product
from types import SimpleNamespace

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from py4j.protocol import Py4JJavaError
from pyspark.sql.functions import col, transform

from reeltally.explorer import Explorer
from reeltally.functions.csv_text import split_fields, unescape_quotes
from reeltally.jobs import loading, publishing
from reeltally.operators.csv_lines import validate_lines
from reeltally.sources import csv_files, schemas
from reeltally.sources.dataset import CsvDataset, Dataset, export_csv_dataset
from tests.support import count_row_occurrences, rows

# Synthetic values that CSV writers and readers are known to mishandle.
EDGE_CASE_FIELDS = ['"', '""', ",", "\\", '\\"', " a ", "#", "\t", "null", "é😀"]
EDGE_CASE_FIELDS += [
    "a\nb",
    "a\r\nb",
    "a\rb",
    "\r",
    "a\0b",
    "\0",
    "\N{BYTE ORDER MARK}a",
]

single_line_text = st.text(st.sampled_from('",\\ a#é\t\0'), max_size=6)


@settings(max_examples=8, deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.tuples(single_line_text, single_line_text), min_size=40, max_size=60),
    st.booleans(),
)
def test_validate_lines_parses_stdlib_csv_output(frame, text_pairs, quote_all):
    buffer = io.StringIO()
    quoting = csv.QUOTE_ALL if quote_all else csv.QUOTE_MINIMAL
    csv.writer(buffer, quoting=quoting).writerows(
        (id_, *pair) for id_, pair in enumerate(text_pairs)
    )
    lines = frame(
        [(line,) for line in buffer.getvalue().splitlines()], "line_text string"
    )
    assert rows(validate_lines(lines, schemas.MOVIES_CSV).drop("line_text")) == [
        (id_, title or None, genres or None, "accepted")
        for id_, (title, genres) in enumerate(text_pairs)
    ]


def parse_csv_line_strict(line):
    """Return the parsed fields, or None if no valid quoting of them reproduces the line."""
    fields = next(csv.reader([line])) or [""]
    quoting_variants = [
        ['"' + field.replace('"', '""') + '"', *([] if {*field} & {*'",'} else [field])]
        for field in fields
    ]
    return fields if line in map(",".join, product(*quoting_variants)) else None


def test_split_fields_matches_strict_parser_on_all_short_lines(frame):
    lines = [
        "".join(chars) for length in range(9) for chars in product('",a', repeat=length)
    ]
    fields = transform(split_fields(col("line")), unescape_quotes)
    parsed_df = frame(zip(lines), "line string").select("line", fields)
    assert dict(parsed_df.collect()) == {
        line: parse_csv_line_strict(line) for line in lines
    }


def test_csv_round_trip_preserves_edge_case_text(spark, frame, tmp_path):
    texts = [*EDGE_CASE_FIELDS, "", None, "x" * 100_000]
    movies = frame(
        [(id_, text, text) for id_, text in enumerate(texts)], schemas.MOVIES
    )
    csv_files.write_csv(movies.toDF("movieId", "title", "genres"), f"{tmp_path}/out")
    assert rows(
        csv_files.scan_movies(spark, f"{tmp_path}/out", line_breaks=True)
    ) == rows(movies)

    stdlib_titles = {}
    for part in tmp_path.glob("out/part-*"):
        with part.open(newline="", encoding="utf-8") as file:
            stdlib_titles |= {
                int(row["movieId"]): row["title"] for row in csv.DictReader(file)
            }
    assert stdlib_titles == {id_: text or "" for id_, text in enumerate(texts)}


def test_csv_round_trip_preserves_dataset(spark, odd_data, tmp_path):
    original = Dataset(spark, str(odd_data))
    export_csv_dataset(original, str(tmp_path))
    reloaded = CsvDataset(spark, str(tmp_path), line_breaks=True)
    for name in ("movies", "ratings", "movie_tags", "movie_links"):
        assert count_row_occurrences(getattr(reloaded, name)) == count_row_occurrences(
            getattr(original, name)
        )


def test_only_explicit_schema_preserves_leading_zeros(spark, tmp_path):
    path = tmp_path / "links.csv"
    path.write_text("movieId,imdbId,tmdbId\r\n1,0000042,7\r\n")
    assert rows(csv_files.scan_links(spark, str(path))) == [(1, "0000042", 7)]
    assert rows(csv_files.scan_links(spark, str(path), infer_schema=True)) == [
        (1, 42, 7)
    ]
    with pytest.raises(Py4JJavaError, match="header does not conform"):
        csv_files.scan_movies(spark, str(path)).collect()


def test_write_csv_requires_overwrite_flag_and_keeps_backup(spark, movies, tmp_path):
    path = f"{tmp_path}/export"
    csv_files.write_csv(movies, path)
    with pytest.raises(FileExistsError):
        csv_files.write_csv(movies.limit(1), path)
    csv_files.write_csv(movies.limit(2), path, overwrite=True)
    (backup_path,) = tmp_path.glob("export.replaced-*")
    assert csv_files.read_csv(spark, path, schemas.MOVIES).count() == 2
    assert rows(csv_files.read_csv(spark, str(backup_path), schemas.MOVIES)) == rows(
        movies
    )


def test_load_csv_quarantines_malformed_lines_with_reason(spark, tmp_path):
    # The malformed lines are synthetic.
    lines = [
        schemas.RATINGS_CSV.header,
        "1,2,3.5,4",
        "",
        '1,"2',
        "1,2,3",
        "n/a,2,3,4",
        ",,,",
    ]
    (tmp_path / "a.csv").write_text("\r\n".join(lines))
    raw = csv_files.read_lines(spark, f"{tmp_path}/a.csv", schemas.RATINGS_CSV)
    valid_df, quarantine_df = loading.load_csv(
        raw, schemas.RATINGS_CSV, f"{tmp_path}/out"
    )
    assert rows(valid_df) == [(None, None, None, None), (1, 2, 3.5, 4)]
    assert rows(quarantine_df) == [
        ("a.csv", '1,"2', "broken_quoting"),
        ("a.csv", "1,2,3", "field_count"),
        ("a.csv", "n/a,2,3,4", "unreadable_number"),
    ]


def test_valid_and_quarantined_ratings_reconcile_with_input(spark, odd_data, tmp_path):
    data = Dataset(spark, str(odd_data))
    valid_df, quarantine_df = loading.validate_ratings(
        data.movies, data.ratings, str(tmp_path)
    )
    assert count_row_occurrences(valid_df) + count_row_occurrences(
        quarantine_df.drop("reason")
    ) == count_row_occurrences(data.ratings)
    assert set(count_row_occurrences(valid_df).values()) == {1}


def test_publishing_error_lists_missing_inputs(spark, tmp_path):
    (tmp_path / "movies.csv").write_text("movieId,title,genres\n")
    with pytest.raises(FileNotFoundError, match="ratings.csv.*tags.csv.*links.csv"):
        publishing.build_derived_tables(spark, str(tmp_path), f"{tmp_path}/out")


def test_publishing_can_be_retried_after_failure(
    spark, frame, movies, ratings, tmp_path, monkeypatch
):
    source = f"{tmp_path}/csv"
    output = f"{tmp_path}/out"
    empty_tags = frame([], schemas.MOVIE_TAGS)
    empty_links = frame([], schemas.MOVIE_LINKS)
    data = SimpleNamespace(
        movies=movies, ratings=ratings, movie_tags=empty_tags, movie_links=empty_links
    )
    export_csv_dataset(data, source)
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(publishing, "favorite_genres", lambda _: 1 / 0)
        publishing.build_derived_tables(spark, source, output)
    with pytest.raises(FileNotFoundError, match="no complete version"):
        publishing.read_published(spark, output)

    publishing.build_derived_tables(spark, source, output)
    published = Explorer.from_published(spark, output)
    direct = Explorer(movies, ratings)
    for command in ("all", "fav 1,2", "watch 0,1,2", "rec 1"):
        assert rows(published.ask(command).rows) == rows(direct.ask(command).rows)
