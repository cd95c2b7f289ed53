"""Run a predefined corpus query: ``python -m reeltally.llm --help``."""

import argparse
import inspect
from collections.abc import Sequence

from reeltally.llm import queries
from reeltally.session import get_session

QUERIES = {
    name: query
    for name, query in inspect.getmembers(queries, inspect.isfunction)
    if inspect.getmodule(query) is queries
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run one query on a data folder, and write the result or show its first rows."""
    parser = argparse.ArgumentParser(
        "reeltally.llm",
        epilog="\n".join(
            f"{name}: {inspect.getdoc(query)}" for name, query in QUERIES.items()
        ),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "name", choices=QUERIES, metavar="name", help="one of the queries below"
    )
    parser.add_argument("data", help="folder of Parquet tables")
    parser.add_argument(
        "--output", help="write the result as Parquet instead of showing its start"
    )
    args = parser.parse_args(argv)
    result = QUERIES[args.name](get_session(), args.data)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show()


if __name__ == "__main__":
    main()
