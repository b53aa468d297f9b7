"""`python -m fleetlens.llm`: run one corpus query on a data directory and store its result."""

from argparse import ArgumentParser, RawDescriptionHelpFormatter
from collections.abc import Sequence

from fleetlens.catalog import get_module_queries
from fleetlens.llm import queries
from fleetlens.session import build_session
from fleetlens.sources.results import store


def main(argv: Sequence[str] | None = None) -> None:
    """Write the selected query's full result to a directory named after it, and show the first rows."""
    queries_by_name = get_module_queries(queries)
    parser = ArgumentParser(
        prog="python -m fleetlens.llm",
        epilog="\n".join(
            f"{name}\n    {query.__doc__}" for name, query in queries_by_name.items()
        ),
        formatter_class=RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "query", choices=queries_by_name, metavar="query", help="one of those below"
    )
    parser.add_argument("data_dir")
    parser.add_argument("output_dir")
    args = parser.parse_args(argv)

    result_df = queries_by_name[args.query](
        build_session(f"fleetlens {args.query}"), args.data_dir
    )
    store(result_df, f"{args.output_dir}/{args.query}").show()


if __name__ == "__main__":
    main()
