"""Run one corpus query from the command line and store its result as Parquet."""

import argparse
from collections.abc import Sequence

from ledgerloom.llm import queries
from ledgerloom.queries import get_module_queries
from ledgerloom.session import start_session
from ledgerloom.storage.scratch import temporary_results


def main(argv: Sequence[str] | None = None) -> None:
    """Run the query named in `argv`, which defaults to the command-line arguments."""
    queries_by_name = get_module_queries(queries)
    parser = argparse.ArgumentParser(prog="ledgerloom.llm", description=__doc__)
    parser.add_argument("query", choices=queries_by_name)
    parser.add_argument("--data", required=True, help="folder of corpus tables")
    parser.add_argument(
        "--parquet", required=True, help="new folder to store the result in"
    )
    parser.add_argument("--master", help="Spark master, unless spark-submit gives one")
    args = parser.parse_args(argv)
    with temporary_results():
        queries_by_name[args.query](
            start_session(args.master), args.data
        ).write.parquet(args.parquet)


if __name__ == "__main__":
    main()
