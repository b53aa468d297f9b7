"""The `fleetlens` command: one subcommand per job.

Paths may be anything that Spark can read or write. The exit status is 0 if the job did all its work, 1 if it
couldn't read its input or an output failed, and 2 for wrong arguments.
"""

import logging
from argparse import ArgumentParser
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException

import fleetlens
from fleetlens import commands
from fleetlens.catalog import discover_queries
from fleetlens.jobs.outputs import JobAborted
from fleetlens.jobs.release import MIN_VEHICLES
from fleetlens.models.estimation import HELD_OUT_YEAR
from fleetlens.plans.tally import MIN_YEAR_ROWS
from fleetlens.quality.suite import EXPECTED_ROWS
from fleetlens.session import build_session

logger = logging.getLogger(__name__)


def main(argv: Sequence[str] | None = None) -> int:
    """Run the subcommand that the arguments name and return the exit status."""
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        for name, query in discover_queries().items():
            print(f"{name:<31} {query.__doc__}")
        return commands.SUCCESS

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger(fleetlens.__name__).setLevel(logging.INFO)
    try:
        return args.run(build_session(f"fleetlens {args.command}"), args)
    except (JobAborted, AnalysisException, FileExistsError, FileNotFoundError) as error:
        logger.error("%s", error)
        return commands.FAILURE


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="fleetlens", description=fleetlens.__doc__)
    subcommands = parser.add_subparsers(
        dest="command", required=True, metavar="command"
    )

    def add(run: Callable[..., int], *paths: str) -> ArgumentParser:
        command = subcommands.add_parser(
            run.__name__, help=run.__doc__, description=run.__doc__
        )
        command.set_defaults(run=run)
        for path in paths:
            command.add_argument(path)
        return command

    validate = add(commands.validate, "input_path", "report_dir")
    validate.add_argument(
        "--list-values", action="store_true", help="add the commonest offending values"
    )
    validate.add_argument(
        "--strict",
        action="store_true",
        help="exit with status 1 for failed checks or lost data",
    )

    analyse = add(commands.analyse, "input_path", "output_dir")
    analyse.add_argument(
        "--parquet",
        action="store_true",
        help="read a table, such as intake's, instead of CSV",
    )

    audit = add(commands.audit, "input_path", "result_dir", "output_dir")
    audit.add_argument(
        "--strict", action="store_true", help="exit with status 1 if a result is stale"
    )

    for command in (analyse, audit):
        command.add_argument(
            "--min-year-rows",
            type=int,
            default=MIN_YEAR_ROWS,
            help="rows that a model year needs",
        )
        command.add_argument(
            "--zero-as-null",
            action="store_true",
            help="leave ranges and prices of 0 out of means",
        )

    release = add(commands.release, "input_path", "output_dir")
    release.add_argument(
        "--min-vehicles",
        type=int,
        default=MIN_VEHICLES,
        help="different ids that a group needs",
    )

    add(commands.export, "result_dir", "export_dir")
    add(commands.charts, "result_dir", "output_dir")

    refresh = add(commands.refresh, "input_path", "output_dir")
    refresh.add_argument(
        "--export-dir", help="where the copy goes, instead of output_dir/export"
    )

    for command in (validate, analyse, refresh):
        command.add_argument(
            "--multiline",
            action="store_true",
            help="allow line breaks inside quoted values",
        )
    for command in (analyse, refresh):
        command.add_argument(
            "--lenient",
            action="store_true",
            help="go on despite ragged lines and unreadable numbers",
        )
    for command in (validate, refresh):
        command.add_argument(
            "--expected-rows",
            type=int,
            nargs=2,
            default=EXPECTED_ROWS,
            help="least and greatest number of rows",
        )

    add(commands.load, "input_path", "output_dir")
    add(commands.intake, "input_path", "output_dir")
    add(commands.quarantine, "input_path", "output_dir")

    estimate = add(commands.estimate, "input_path", "output_dir")
    estimate.add_argument(
        "--target", choices=commands.ESTIMATES, default="range", help="what to learn"
    )
    estimate.add_argument(
        "--held-out-year",
        type=int,
        default=HELD_OUT_YEAR,
        help="the model year to test on",
    )

    merge = add(commands.merge, "updates_path", "registry_dir")
    merge.add_argument(
        "--start-from",
        help="the Parquet edition that a new stored registry starts from",
    )
    merge.add_argument(
        "--compact",
        action="store_true",
        help="fold all batches into a new snapshot afterwards",
    )

    add(commands.revise, "input_path", "updates_path", "output_dir")
    add(commands.diff, "old_path", "new_path", "output_dir")

    stream = add(commands.stream)
    stream.add_argument("job", choices=commands.STREAMS)
    stream.add_argument("landing_dir")
    stream.add_argument("output_dir")
    stream.add_argument(
        "--interval",
        help="keep running and look for files this often, such as '1 minute'",
    )

    query = add(commands.query)
    query.add_argument(
        "name", choices=discover_queries(), metavar="name", help="see 'fleetlens list'"
    )
    query.add_argument("data_dir")
    query.add_argument(
        "--output-dir",
        help="store the whole result here, in a folder of the query's name",
    )

    subcommands.add_parser("list", help="List the named queries.")
    return parser
