"""Detect registrations whose values pass the checks individually but rarely occur together.

Many columns have an approximate functional dependency: a census tract lies in one county, and a VIN prefix
identifies one model. The most frequent value for each context is derived from the registry itself, and a row with
a different value is scored by how much rarer that value is.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    explode,
    flatten,
    lit,
    log2,
    posexplode,
    printf,
    rint,
    sort_array,
    struct,
    try_divide,
)

from fleetlens.functions.rows import row_hash
from fleetlens.functions.vehicles import known
from fleetlens.operators.aggregates import count_by, sum_by
from fleetlens.operators.filters import exclude, filter_not_null
from fleetlens.operators.joins import Lookup
from fleetlens.operators.reuse import checkpoint
from fleetlens.quality.quarantine import passing_rows

_PAIR_KEYS = ["relation_no", "context", "value"]


@dataclass(frozen=True)
class Relation:
    """An approximate functional dependency: the `context` columns usually determine the `subject` columns.

    With `by_magnitude`, the subject is a single numeric column, bucketed to the nearest power of two.
    """

    context: tuple[str, ...]
    subject: tuple[str, ...]
    by_magnitude: bool = False

    def value(self) -> Column:
        """Return the subject as a string, or null if any part of it is unknown."""
        if self.by_magnitude:
            return (
                F.pow(2, rint(log2(known(*self.subject)))).cast("bigint").cast("string")
            )
        return _concat_columns(self.subject)

    def sentence(self) -> str:
        """Return a finding's message template, with placeholders for the context, value and most frequent value."""
        placeholder = "about %s" if self.by_magnitude else "%s"
        return f"{'/'.join(self.context)} %s has {'/'.join(self.subject)} {placeholder}, usually {placeholder}"


# Relations are grouped by the entity they describe. Each group's columns have low combined cardinality.
VEHICLE_RELATIONS = (
    Relation(("vin_prefix",), ("make", "model", "model_year")),
    Relation(("make", "model"), ("ev_type",)),
    Relation(("make", "model", "ev_type"), ("electric_range",), by_magnitude=True),
    Relation(("make", "model"), ("base_msrp",), by_magnitude=True),
    Relation(("electric_range",), ("cafv_eligibility",)),
)
ADDRESS_RELATIONS = (
    Relation(("state", "city"), ("county",)),
    Relation(("postal_code",), ("state", "county")),
    Relation(("census_tract",), ("state", "county")),
)


def find_anomalous_registrations(
    registrations: DataFrame,
    groups: Sequence[Sequence[Relation]] = (VEHICLE_RELATIONS, ADDRESS_RELATIONS),
    min_odds: float = 10.0,
) -> DataFrame:
    """Return distinct rows that pass the checks but are anomalous, with a `score` and readable `findings`.

    A finding is a value at least `min_odds` times rarer than the most frequent value for its context. Each adds
    log2 of those odds to the score. Rarity alone is not enough: a context that occurs once has no finding.

    Findings are computed per distinct combination of a group's columns and then joined back to the rows.
    """
    column_sets = [
        sorted({name for r in group for name in (*r.context, *r.subject)})
        for group in groups
    ]
    columns = sorted(set().union(*column_sets))
    counts = (
        passing_rows(registrations)
        .groupingSets(column_sets, *columns)
        .agg(count("*").alias("n_rows"))
    )
    combinations = checkpoint(counts).withColumn("combination", row_hash(columns))
    findings = Lookup(
        _find_anomalous_combinations(combinations, list(chain(*groups)), min_odds),
        ["combination"],
    )

    # Build one join key per group, with the other groups' columns set to null to match the grouping sets.
    join_keys = [
        row_hash([c if c in column_set else lit(None) for c in columns])
        for column_set in column_sets
    ]
    flagged = findings.join(
        registrations.withColumn("combination", explode(array(*join_keys)))
    )
    return _score_rows(passing_rows(flagged), registrations.columns)


def _score_rows(flagged: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Score each distinct row, counting its `copies` and merging its findings in descending score order."""
    return (
        count_by(flagged, [*columns, "found"], "copies")
        .groupBy(*columns, "copies")
        .agg(sort_array(flatten(collect_list("found")), asc=False).alias("found"))
        .select(
            *columns,
            "copies",
            aggregate("found.bits", lit(0.0), lambda acc, bits: acc + bits).alias(
                "score"
            ),
            array_join("found.finding", "; ").alias("findings"),
        )
    )


def _find_anomalous_combinations(
    combinations: DataFrame, relations: Sequence[Relation], min_odds: float
) -> DataFrame:
    """Return the anomalous combinations with their findings in `found`, at most one per relation."""
    pair_structs = (
        struct(_concat_columns(r.context).alias("context"), r.value().alias("value"))
        for r in relations
    )
    exploded_pairs = posexplode(array(*pair_structs)).alias("relation_no", "pair")
    pairs = combinations.select("combination", "n_rows", exploded_pairs).select(
        "*", "pair.*"
    )
    pairs = filter_not_null(pairs, "context", "value")
    return (
        Lookup(_find_rare_pairs(pairs, relations, min_odds), _PAIR_KEYS)
        .join(pairs)
        .groupBy("combination")
        .agg(sort_array(collect_set(struct("bits", "finding"))).alias("found"))
    )


def _find_rare_pairs(
    pairs: DataFrame, relations: Sequence[Relation], min_odds: float
) -> DataFrame:
    """Return the anomalous (context, value) pairs with their log-odds (`bits`) and message (`finding`)."""
    counts = sum_by(pairs, _PAIR_KEYS, "n_rows")
    modes = counts.groupBy("relation_no", "context").agg(
        F.max(struct("n_rows", "value")).alias("usual")
    )
    odds = col("usual.n_rows") / col("n_rows")
    rare_pairs = counts.join(modes, ["relation_no", "context"]).filter(odds >= min_odds)

    # Values in adjacent magnitude buckets can be nearly equal, so they are not treated as different.
    ratio = try_divide(
        col("value").try_cast("double"), col("usual.value").try_cast("double")
    )
    is_adjacent = lit([r.by_magnitude for r in relations])[
        col("relation_no")
    ] & ratio.between(0.5, 2)
    template = lit([r.sentence() for r in relations])[col("relation_no")]
    finding = printf(template, "context", "value", "usual.value")
    return exclude(rare_pairs, is_adjacent).select(
        *_PAIR_KEYS, log2(odds).alias("bits"), finding.alias("finding")
    )


def _concat_columns(columns: Sequence[str]) -> Column:
    """Concatenate the columns with a "/" separator. The result is null if any column is null."""
    parts = [part for name in columns for part in (lit("/"), col(name).cast("string"))]
    return concat(*parts[1:])
