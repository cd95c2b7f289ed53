"""End-to-end CLI tests, from CSV input to query results."""

import pytest

from reeltally.cli import main
from reeltally.jobs.incremental import MovieStatsStore
from reeltally.jobs.publishing import read_published
from reeltally.jobs.segmentation import SegmentStore
from reeltally.operators.catalog import movie_stats
from reeltally.plans.registry import QUERIES
from reeltally.sources.dataset import Dataset
from tests.support import rows

pytestmark = pytest.mark.usefixtures("spark")


@pytest.fixture
def csv_folder(tmp_path):
    """Write a synthetic CSV dataset and return its directory."""
    files = {
        "movies.csv": 'movieId,title,genres\n1,"Road, The (1995)",Drama\n2,Kites (1995),Comedy\n',
        "ratings.csv": "userId,movieId,rating,timestamp\n1,1,3.0,10\n2,2,4.5,11\n",
        "tags.csv": "userId,movieId,tag,timestamp\n1,1,slow,12\n",
        "links.csv": "movieId,imdbId,tmdbId\n1,0000001,5\n",
    }
    csv_dir = tmp_path / "csv"
    csv_dir.mkdir()
    for name, text in files.items():
        (csv_dir / name).write_text(text)
    return csv_dir


def test_ask_prints_sorted_page_and_summary(csv_folder, capsys):
    options = ["--format", "csv", "--sortd", "avg_rating", "--goto", "2"]
    assert main(["ask", str(csv_folder), "year 1995", *options]) == 0
    stdout = capsys.readouterr().out
    assert (
        "Road, The" in stdout and "Kites" not in stdout and "result_count: 2" in stdout
    )


def test_invalid_request_prints_error_and_exits_nonzero(csv_folder, capsys):
    assert (
        main(["ask", str(csv_folder), "all", "--format", "csv", "--sort", "length"])
        == 1
    )
    assert "Cannot sort by 'length'" in capsys.readouterr().err


def test_ask_queries_published_tables(csv_folder, tmp_path, capsys):
    assert main(["publish", str(csv_folder), f"{tmp_path}/out"]) == 0
    assert main(["ask", f"{tmp_path}/out", "fav 2", "--format", "published"]) == 0
    assert "Comedy" in capsys.readouterr().out


def test_ask_and_publish_tolerate_malformed_lines(spark, csv_folder, tmp_path, capsys):
    with (csv_folder / "ratings.csv").open("a") as file:
        file.write("3,2,1.0,n/a\n4,2\n")
    assert main(["ask", str(csv_folder), "movie 2", "--format", "csv"]) == 0
    assert "4.5" in capsys.readouterr().out
    assert main(["publish", str(csv_folder), f"{tmp_path}/out"]) == 0
    assert "quarantined: 2" in capsys.readouterr().out
    published = read_published(spark, f"{tmp_path}/out")
    assert rows(published["quarantine/ratings"]) == [("3,2,1.0,n/a",), ("4,2",)]
    assert published["ratings"].count() == 2


@pytest.mark.parametrize("form", ["csv", "published"])
def test_segments_are_fitted_once_by_default(csv_folder, tmp_path, monkeypatch, form):
    if form == "published":
        assert main(["publish", str(csv_folder), f"{tmp_path}/published"]) == 0
    assert main(["ask", f"{tmp_path}/{form}", "cluster", "--format", form]) == 0
    monkeypatch.setattr(SegmentStore, "fit", lambda *_: pytest.fail("fitted again"))
    assert main(["ask", f"{tmp_path}/{form}", "cluster", "--format", form]) == 0


def test_load_rejects_wrong_column_order(tmp_path, capsys):
    (tmp_path / "swapped.csv").write_text(
        "movieId,userId,rating,timestamp\n100,7,4.0,5\n"
    )
    assert main(["load", "ratings", f"{tmp_path}/swapped.csv", f"{tmp_path}/out"]) == 1
    assert "swapped.csv is headed 'movieId,userId" in capsys.readouterr().err


def test_merge_and_erase_update_published_tables_idempotently(
    spark, frame, csv_folder, tmp_path
):
    published_dir = f"{tmp_path}/out"
    batch_dir = tmp_path / "delivery"
    batch_dir.mkdir()
    (batch_dir / "movies-1.csv").write_text("movieId,title,genres\n2,Early,War\n")
    (batch_dir / "movies-2.csv").write_text(
        "movieId,title,genres\n2,Late,War\n2,Last,War\n"
    )
    (batch_dir / "ratings.csv").write_text(
        "userId,movieId,rating,timestamp\n3,2,0.5,12\n"
    )
    frame([(2,)], "user_id long").write.parquet(f"{tmp_path}/users")
    assert main(["publish", str(csv_folder), published_dir]) == 0
    for _ in range(2):
        assert main(["merge", str(batch_dir), published_dir, "--name", "february"]) == 0
        assert (
            main(["erase", f"{tmp_path}/users", published_dir, "--name", "ticket-1"])
            == 0
        )
    published = read_published(spark, published_dir)
    assert rows(published["movie_stats"], "title", "avg_rating", "watches")[0] == (
        "Last",
        0.5,
        1,
    )
    segments_df = SegmentStore(spark, published.segments_folder).segments()
    assert rows(segments_df, "user_id") == [(1,), (3,)]


def test_stream_reads_loaded_ratings(csv_folder, tmp_path, capsys):
    assert (
        main(["load", "ratings", f"{csv_folder}/ratings.csv", f"{tmp_path}/loaded"])
        == 0
    )
    assert "accepted: 2, quarantined: 0" in capsys.readouterr().out
    (table_dir,) = tmp_path.glob("loaded/*/table")
    assert main(["stream", "latest", str(table_dir), f"{tmp_path}/job"]) == 0
    assert "4.5" in capsys.readouterr().out


def test_deliver_applies_each_batch_exactly_once(spark, odd_data, tmp_path, caplog):
    for table in ("ratings", "rating_updates", "rating_updates"):
        options = ["--name", table, "--movies", f"{odd_data}/movies.parquet"]
        assert (
            main(["deliver", f"{odd_data}/{table}.parquet", str(tmp_path), *options])
            == 0
        )
    assert caplog.text.count("Skipped rating_updates") == 3
    data = Dataset(spark, str(odd_data))
    stats_df = MovieStatsStore(spark, f"{tmp_path}/movie_totals").stats(data.movies)
    assert rows(stats_df) == rows(
        movie_stats(data.movies, data.ratings.union(data.rating_updates))
    )


def test_lists_all_queries_and_writes_query_output(spark, odd_data, tmp_path, capsys):
    assert main(["queries"]) == 0
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        QUERIES
    )
    assert (
        main(["query", "top_genres", str(odd_data), "--output", f"{tmp_path}/out"]) == 0
    )
    assert not spark.read.parquet(f"{tmp_path}/out").isEmpty()
