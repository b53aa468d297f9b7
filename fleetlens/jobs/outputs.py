"""Write a job's outputs with per-output failure isolation and status reporting."""

import json
import logging
import time
from collections.abc import Callable, Mapping, Sequence
from dataclasses import asdict, astuple, dataclass, replace
from functools import partial

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from fleetlens.session import run_together
from fleetlens.sources.folders import read_text, write_text
from fleetlens.sources.results import write_result
from fleetlens.sources.tables import literal_table

logger = logging.getLogger(__name__)

WRITTEN = "written"
EMPTY = "empty"
SKIPPED = "skipped"
FAILED = "failed"
NOT_RUN = "not_run"

STATUS_FILE = "status.json"
OUTCOME_SCHEMA = "output_name string, status string, n_rows bigint, control_total double, seconds double, error string"


@dataclass(frozen=True)
class Output:
    """Definition of an output table, produced by applying `build` to the job input named `source`.

    The sum of the `measure` column is its control total. `folder_per` is an optional partition column.
    """

    name: str
    source: str
    build: Callable[[DataFrame], DataFrame]
    measure: str
    folder_per: str | None = None


@dataclass(frozen=True)
class Outcome:
    """Status and metrics from writing one output."""

    output_name: str
    status: str
    n_rows: int = 0
    control_total: float | None = None
    seconds: float = 0.0
    error: str | None = None


class JobAborted(RuntimeError):
    """Raised when a job can't read its input and has written nothing. `outcomes` lists the outputs not run."""

    def __init__(self, message: str, outputs: Sequence[Output] = ()):
        super().__init__(message)
        self.outcomes = [
            Outcome(output.name, NOT_RUN, error=message) for output in outputs
        ]


def unchanged(df: DataFrame) -> DataFrame:
    """Return `df` as is. Used as the `build` function of pass-through outputs."""
    return df


def write_outputs(
    spark: SparkSession,
    outputs: Sequence[Output],
    sources: Mapping[str, DataFrame],
    output_dir: str,
    get_empty_status: Callable[[Output], str] = lambda _: EMPTY,
) -> list[Outcome]:
    """Overwrite one directory per output, concurrently. `get_empty_status` returns the status for an empty output.

    The outcomes are also written to `STATUS_FILE` in `output_dir` as JSON Lines. Every output is marked `NOT_RUN`
    until the run finishes, so that data from the previous run is never mistaken for this run's.
    """

    def try_write(output: Output) -> Outcome:
        start_time = time.monotonic()
        try:
            outcome = _write_output(
                output, sources[output.source], output_dir, get_empty_status(output)
            )
        except Exception as error:
            logger.error("%s failed: %s", output.name, error)
            outcome = Outcome(
                output.name, FAILED, error=f"{type(error).__name__}: {error}"
            )
        return replace(outcome, seconds=round(time.monotonic() - start_time, 3))

    def write_status(outcomes: list[Outcome]) -> list[Outcome]:
        write_text(
            spark,
            f"{output_dir}/{STATUS_FILE}",
            "".join(f"{json.dumps(asdict(o))}\n" for o in outcomes),
        )
        return outcomes

    write_status([Outcome(output.name, NOT_RUN) for output in outputs])
    return write_status(
        run_together(spark, [partial(try_write, output) for output in outputs])
    )


def is_from_last_run(spark: SparkSession, output_dir: str, name: str) -> bool:
    """Return whether the last run into `output_dir` wrote this output, or True if there is no status file."""
    status_text = read_text(spark, f"{output_dir}/{STATUS_FILE}")
    if status_text is None:
        return True
    outcomes = (Outcome(**json.loads(line)) for line in status_text.splitlines())
    return any(
        outcome.output_name == name and outcome.status in (WRITTEN, EMPTY)
        for outcome in outcomes
    )


def outcome_table(spark: SparkSession, outcomes: Sequence[Outcome]) -> DataFrame:
    """Return the outcomes as a DataFrame with `OUTCOME_SCHEMA`."""
    return literal_table(spark, map(astuple, outcomes), OUTCOME_SCHEMA)


def _write_output(
    output: Output, source_df: DataFrame, output_dir: str, empty_status: str
) -> Outcome:
    observation = Observation()
    metrics = count("*").alias("n_rows"), F.sum(output.measure).cast("double").alias(
        "control_total"
    )
    result_df = output.build(source_df).observe(observation, *metrics)
    write_result(result_df, f"{output_dir}/{output.name}", output.folder_per)
    return Outcome(
        output.name,
        WRITTEN if observation.get["n_rows"] else empty_status,
        **observation.get,
    )
