"""Ingest CSV extracts, routing each data line to exactly one output table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    format_string,
    lit,
    struct,
    when,
)

from fleetlens.extracts.parsing import (
    LOADED,
    file_ids,
    select_loaded_rows,
    parse_lines,
    select_rejected_lines,
)
from fleetlens.operators.filters import filter_not_null
from fleetlens.operators.joins import Lookup
from fleetlens.operators.reuse import cached
from fleetlens.quality.quarantine import failed_checks
from fleetlens.schema import REGISTRY_COLUMNS
from fleetlens.sources.results import store_all

REJECTED = "rejected"
QUARANTINED = "quarantined"
SUPERSEDED = "superseded"
ACCEPTED = "accepted"
OUTCOMES = (REJECTED, QUARANTINED, SUPERSEDED, ACCEPTED)


def load_extracts(lines: DataFrame, output_dir: str) -> DataFrame:
    """Parse the lines and overwrite the `loaded` and `rejected` tables in `output_dir`.

    Return every data line from those tables with its status and, if it was loaded, its parsed values.
    """
    # Parsing is recomputed for each write, which is cheaper than caching every line.
    parsed = parse_lines(lines)
    loaded, rejected = store_all(
        output_dir,
        loaded=select_loaded_rows(parsed),
        rejected=select_rejected_lines(parsed),
    )
    all_lines = loaded.withColumn("status", lit(LOADED)).unionByName(
        rejected, allowMissingColumns=True
    )
    return all_lines.select("file_id", "line_no", "status", *REGISTRY_COLUMNS)


def ingest_extracts(lines: DataFrame, output_dir: str) -> DataFrame:
    """Overwrite the `accepted` and `set_aside` tables in `output_dir` and return per-file line counts by outcome.

    A line is rejected if it can't be parsed, quarantined if it fails a row check, and superseded if a later valid
    line (ordered by file, then line number) has the same vehicle ID. All other lines are accepted.
    """
    with cached(_classify_lines(parse_lines(lines))) as classified:
        resolved = _mark_superseded(classified)
        is_accepted = col("outcome") == ACCEPTED
        accepted, excluded = store_all(
            output_dir,
            accepted=resolved.filter(is_accepted).select(
                "file_id", "line_no", *REGISTRY_COLUMNS
            ),
            set_aside=resolved.filter(~is_accepted).select(
                "file_id", "line_no", "line_text", "outcome", "reason"
            ),
        )
    # Union in the file IDs with a null outcome so that files without data lines still get a row of zero counts.
    outcomes = (
        excluded.select("file_id", "outcome")
        .union(accepted.select("file_id", lit(ACCEPTED)))
        .unionByName(file_ids(lines), allowMissingColumns=True)
    )
    return outcomes.groupBy("file_id").agg(
        *(count_if(col("outcome") == name).alias(name) for name in OUTCOMES)
    )


def _classify_lines(parsed: DataFrame) -> DataFrame:
    """Classify each line as rejected, quarantined or accepted, before deduplication."""
    df = parsed.withColumn("reason", coalesce("reason", failed_checks()))
    outcome = (
        when(col("status") != LOADED, REJECTED)
        .when(col("reason") != "", QUARANTINED)
        .otherwise(ACCEPTED)
    )
    return df.withColumn("outcome", outcome).drop("status")


def _mark_superseded(classified: DataFrame) -> DataFrame:
    """Mark all but the last valid line per vehicle as superseded. Only duplicate IDs are joined back."""
    is_valid = col("outcome") == ACCEPTED
    position = struct("file_id", "line_no")
    duplicate_ids = (
        filter_not_null(classified.filter(is_valid), "vehicle_id")
        .groupBy("vehicle_id")
        .agg(count("*").alias("lines"), F.max(position).alias("last"))
        .filter(col("lines") > 1)
        .drop("lines")
    )
    is_superseded = is_valid & (position != col("last"))
    superseded_reason = format_string(
        "repeated in file %s, line %s", "last.file_id", "last.line_no"
    )
    return (
        Lookup(duplicate_ids, ["vehicle_id"])
        .join(classified, "left")
        .withColumns(
            {
                "outcome": when(is_superseded, SUPERSEDED).otherwise(col("outcome")),
                "reason": when(is_superseded, superseded_reason).otherwise(
                    col("reason")
                ),
            }
        )
    )
