"""Command-line interface. See ``python -m reeltally --help``."""

import argparse
import hashlib
import inspect
import logging
import sys
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

from reeltally.explorer import Explorer
from reeltally.jobs.delivery import publish_delivery
from reeltally.jobs.erasure import erase_users
from reeltally.jobs.incremental import apply_ratings_batch
from reeltally.jobs.loading import load_csv
from reeltally.jobs.publishing import (
    INPUT_TABLES,
    Published,
    build_derived_tables,
    describe_tables,
    read_published,
)
from reeltally.plans.registry import QUERIES
from reeltally.session import get_session
from reeltally.sources import filesystem, schemas
from reeltally.sources.csv_files import read_delivery, read_lines, split_malformed_rows
from reeltally.sources.dataset import CsvDataset, Dataset
from reeltally.sources.tables import read_table
from reeltally.streaming.aggregates import (
    LiveFavoriteGenres,
    LiveLatestRatings,
    LiveMovieStats,
)
from reeltally.streaming.inbox import file_stream
from reeltally.streaming.ingest import IngestRatings
from reeltally.streaming.segments import LiveSegments
from reeltally.streaming.sessions import RatingSessions
from reeltally.streaming.trending import TrendingMovies

_STREAMING_JOBS = {
    "ingest": IngestRatings,
    "latest": LiveLatestRatings,
    "sessions": RatingSessions,
}
_STREAMING_JOBS_WITH_CATALOG = {
    "stats": LiveMovieStats,
    "favorites": LiveFavoriteGenres,
    "trending": TrendingMovies,
    "segments": LiveSegments,
}


def _create_spark_session(args: argparse.Namespace) -> SparkSession:
    spark = get_session(args.master)
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def _create_explorer(spark: SparkSession, args: argparse.Namespace) -> Explorer:
    if args.format == "published":
        return Explorer.from_published(spark, args.data, args.segments)
    if args.format == "csv":
        data = CsvDataset(spark, args.data, mark_malformed=True)
        movies, ratings = (
            split_malformed_rows(df)[0] for df in (data.movies, data.ratings)
        )
    else:
        data = Dataset(spark, args.data)
        movies, ratings = data.movies, data.ratings
    return Explorer(
        movies, ratings, args.segments or _segments_folder(spark, args.data)
    )


def _segments_folder(spark: SparkSession, data_dir: str) -> str:
    """Return a segments directory in the Spark warehouse, keyed by the dataset's path and size."""
    cache_key = (
        f"{filesystem.qualify_path(spark, data_dir)} {filesystem.size(spark, data_dir)}"
    )
    digest = hashlib.sha256(cache_key.encode()).hexdigest()[:16]
    return f"{spark.conf.get('spark.sql.warehouse.dir')}/reeltally/segments-{digest}"


def _run_ask(args: argparse.Namespace) -> None:
    answer = _create_explorer(_create_spark_session(args), args).ask(args.command)
    if args.sort or args.sortd:
        answer = answer.sorted_by(args.sort or args.sortd, descending=bool(args.sortd))
    answer.page(args.goto, args.rows).show(args.rows, truncate=args.max)
    print(
        ", ".join(
            f"{name}: {value}"
            for name, value in answer.summary.first().asDict().items()
        )
    )


def _list_queries(_: argparse.Namespace) -> None:
    for name, query in QUERIES.items():
        print(f"{name:28}{inspect.getdoc(query).splitlines()[0]}")


def _run_query(args: argparse.Namespace) -> None:
    result = QUERIES[args.name](_create_spark_session(args), args.data)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show()


def _run_publish(args: argparse.Namespace) -> None:
    spark = _create_spark_session(args)
    tables = build_derived_tables(
        spark, args.input, args.output, line_breaks=args.line_breaks
    )
    describe_tables(tables).show()
    _print_quarantine_count(read_published(spark, args.output))


def _run_merge(args: argparse.Namespace) -> None:
    spark = _create_spark_session(args)
    stored = read_published(spark, args.tables)
    lines = read_delivery(spark, args.delivery)
    _print_quarantine_count(publish_delivery(stored, lines, args.tables, args.name))


def _print_quarantine_count(version: Published) -> None:
    print(
        f"quarantined: {sum(version[f'quarantine/{name}'].count() for name in INPUT_TABLES)}"
    )


def _run_erase(args: argparse.Namespace) -> None:
    report = erase_users(
        args.tables, _create_spark_session(args).read.parquet(args.users), args.name
    )
    report.groupBy().sum("removed_ratings", "removed_tags").show()


def _run_load(args: argparse.Namespace) -> None:
    layout = schemas.CSV_LAYOUTS[args.kind]
    lines = read_lines(_create_spark_session(args), args.input, layout)
    table, quarantine = load_csv(lines, layout, args.output)
    print(f"accepted: {table.count()}, quarantined: {quarantine.count()}")


def _run_deliver(args: argparse.Namespace) -> None:
    spark = _create_spark_session(args)
    movies = read_table(spark, args.movies, schemas.MOVIES)
    ratings = read_table(spark, args.ratings, schemas.RATINGS)
    apply_ratings_batch(movies, ratings, args.stores, args.name)


def _stream(args: argparse.Namespace) -> None:
    if args.job in _STREAMING_JOBS_WITH_CATALOG and not args.movies:
        raise ValueError(f"The {args.job} stream needs --movies")
    spark = _create_spark_session(args)
    if args.job in _STREAMING_JOBS:
        job = _STREAMING_JOBS[args.job](spark, args.folder)
    else:
        movies = read_table(spark, args.movies, schemas.MOVIES)
        job = _STREAMING_JOBS_WITH_CATALOG[args.job](spark, args.folder, movies)
    ratings = file_stream(spark, args.inbox, schemas.RATINGS, args.files_per_batch)
    if args.every:
        job.start(ratings, processingTime=args.every).awaitTermination()
    else:
        job.catch_up(ratings).show()


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "reeltally", description="Movie rating analytics on Spark."
    )
    parser.add_argument(
        "--master", help="Spark master; by default that of spark-submit"
    )
    tasks = parser.add_subparsers(required=True, metavar="task")

    ask = tasks.add_parser("ask", help="answer one typed command, such as 'rec 7'")
    ask.add_argument("data", help="folder of the data set")
    ask.add_argument("command")
    ask.add_argument(
        "--format", choices=["parquet", "csv", "published"], default="parquet"
    )
    ask.add_argument(
        "--segments", help="another folder for 'cluster' to keep its result in"
    )
    sort_group = ask.add_mutually_exclusive_group()
    sort_group.add_argument("--sort", metavar="COLUMN", help="sort ascending")
    sort_group.add_argument("--sortd", metavar="COLUMN", help="sort descending")
    ask.add_argument(
        "--goto", type=int, default=1, metavar="ROW", help="first row to show"
    )
    ask.add_argument("--rows", type=int, default=50, help="number of rows to show")
    ask.add_argument(
        "--max", type=int, default=60, metavar="WIDTH", help="widest field to show"
    )
    ask.set_defaults(run=_run_ask)

    tasks.add_parser("queries", help="list the ready-made queries").set_defaults(
        run=_list_queries
    )

    query = tasks.add_parser("query", help="run a ready-made query")
    query.add_argument("name", choices=QUERIES, metavar="name")
    query.add_argument("data", help="folder of Parquet tables")
    query.add_argument(
        "--output", help="write the result as Parquet instead of showing its start"
    )
    query.set_defaults(run=_run_query)

    publish = tasks.add_parser(
        "publish", help="build the derived tables from the four CSV inputs"
    )
    publish.add_argument("input")
    publish.add_argument("output")
    publish.add_argument(
        "--line-breaks", action="store_true", help="titles or tags may span lines"
    )
    publish.set_defaults(run=_run_publish)

    merge = tasks.add_parser(
        "merge", help="publish a new version with a CSV delivery merged in"
    )
    merge.add_argument(
        "delivery", help="folder of movies*, ratings*, tags* and links* files"
    )
    merge.add_argument("tables", help="folder of the published tables")
    merge.add_argument("--name", required=True, help="a name that is applied only once")
    merge.set_defaults(run=_run_merge)

    erase = tasks.add_parser("erase", help="publish a new version without some users")
    erase.add_argument("users", help="Parquet table with a user_id column")
    erase.add_argument("tables", help="folder of the published tables")
    erase.add_argument("--name", required=True, help="a name that is applied only once")
    erase.set_defaults(run=_run_erase)

    load = tasks.add_parser(
        "load", help="load CSV files into a table, quarantining bad lines"
    )
    load.add_argument("kind", choices=schemas.CSV_LAYOUTS)
    load.add_argument("input")
    load.add_argument("output")
    load.set_defaults(run=_run_load)

    deliver = tasks.add_parser(
        "deliver", help="apply a delivery of ratings to the stored tables"
    )
    deliver.add_argument("ratings", help="Parquet table of the delivered ratings")
    deliver.add_argument("stores", help="folder of the stored tables")
    deliver.add_argument(
        "--name", required=True, help="a name that is applied only once"
    )
    deliver.add_argument("--movies", required=True, help="Parquet table of the catalog")
    deliver.set_defaults(run=_run_deliver)

    stream = tasks.add_parser(
        "stream", help="keep a table current from arriving rating files"
    )
    stream.add_argument(
        "job", choices=[*_STREAMING_JOBS, *_STREAMING_JOBS_WITH_CATALOG]
    )
    stream.add_argument("inbox", help="folder in which Parquet files of ratings arrive")
    stream.add_argument("folder", help="folder of the job's checkpoint and output")
    stream.add_argument("--movies", help="Parquet table of the catalog")
    stream.add_argument("--files-per-batch", type=int)
    stream.add_argument(
        "--every", metavar="INTERVAL", help="keep running, e.g. every '5 minutes'"
    )
    stream.set_defaults(run=_stream)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run the selected subcommand and return the exit code."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("reeltally").setLevel(logging.INFO)
    try:
        args.run(args)
    except (ValueError, OSError, AnalysisException) as error:
        print(f"reeltally: {error}", file=sys.stderr)
        return 1
    return 0
