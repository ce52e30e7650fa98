"""Run one ready-made query on a folder of tables: ``python -m emenda.queries gold_view /data/tables``."""

from argparse import ArgumentParser
from collections.abc import Callable, Mapping

from emenda.queries import all_queries
from emenda.session import build_session


def run_query_cli(
    queries: Mapping[str, Callable], program: str, description: str
) -> None:
    """Run the query named on the command line and show or write its result."""
    parser = ArgumentParser(prog=program, description=description)
    parser.add_argument(
        "query", choices=sorted(queries), metavar="query", help="one of: %(choices)s"
    )
    parser.add_argument("folder")
    parser.add_argument(
        "--output",
        help="write the whole result to this new folder instead of showing its first rows",
    )
    args = parser.parse_args()

    result = queries[args.query](build_session(), args.folder)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show()


if __name__ == "__main__":
    run_query_cli(all_queries(), "python -m emenda.queries", __doc__)
