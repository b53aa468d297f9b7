"""Greedy maximum-coverage selection of charging sites: each site covers the most vehicles not yet covered.

Every location is a candidate, and its marginal gain (`new_vehicles`) is computed in full once. Gains then only
decrease, and only near a selected site. A candidate with no better one nearby is therefore guaranteed to be selected
with its current gain, so a single iteration can select sites in many towns.
"""

import math
from functools import reduce
from itertools import accumulate
from operator import or_

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, when, zeroifnull

from fleetlens.operators.aggregates import count_by, sum_by
from fleetlens.operators.filters import filter_not_null
from fleetlens.operators.proximity import (
    AXES,
    GRID_CELL_COLUMNS,
    km_to_chord_length,
    is_within,
    sum_weights_within_radius,
    with_position,
)
from fleetlens.operators.reuse import checkpoint_and_measure
from fleetlens.plans.geography import with_coordinates
from fleetlens.sources.folders import staging_folder
from fleetlens.sources.results import store
from fleetlens.sources.tables import literal_table

SITE_PLAN_SCHEMA = "place int, lon double, lat double, vehicles_in_reach bigint, new_vehicles bigint, covered_share double"

# Multiple of the radius: sites this far from a grid cell's best candidate share no vehicles with any candidate in it.
_MIN_SEPARATION_FACTOR = 2 + math.sqrt(3)


def charging_site_plan(
    registrations: DataFrame, max_sites: int = 20, kilometres: float = 5.0
) -> DataFrame:
    """Select up to `max_sites` vehicle locations as charging sites, in build order.

    Fewer sites are returned only if every vehicle is already within `kilometres` of one. Ties are broken by lowest
    longitude, then latitude. Rows without valid coordinates are excluded, and duplicate rows are counted.
    """
    if kilometres <= 0:
        raise ValueError("kilometres must be positive")
    spark = registrations.sparkSession
    radius = km_to_chord_length(kilometres)
    location_counts = filter_not_null(
        with_coordinates(count_by(registrations, ["vehicle_location"], "uncovered")),
        "lon",
    )
    points, metrics = checkpoint_and_measure(
        with_position(sum_by(location_counts, ["lon", "lat"], "uncovered"), radius),
        vehicles=F.sum("uncovered"),
    )
    coverage = sum_weights_within_radius(
        points, points, "uncovered", radius
    ).withColumnRenamed("uncovered", "in_reach")
    candidates = points.join(coverage, ["lon", "lat"]).withColumn(
        "new_vehicles", col("in_reach")
    )

    selected_sites = []
    with staging_folder(spark) as staging_dir:
        for iteration in range(max_sites):
            candidates = store(candidates, f"{staging_dir}/pass-{iteration}")
            new_sites = _select_independent_sites(candidates, max_sites, radius)
            top_sites = sorted(selected_sites + new_sites, key=_site_sort_key)[
                :max_sites
            ]
            if top_sites == selected_sites:
                break
            selected_sites, candidates = top_sites, _update_candidates(
                candidates, new_sites, radius
            )

    running_totals = accumulate(site.new_vehicles for site in selected_sites)
    rows = [
        (
            rank,
            site.lon,
            site.lat,
            site.in_reach,
            site.new_vehicles,
            running_total / metrics["vehicles"],
        )
        for rank, (site, running_total) in enumerate(
            zip(selected_sites, running_totals), 1
        )
    ]
    return literal_table(spark, rows, SITE_PLAN_SCHEMA)


def _site_sort_key(site: Row) -> tuple[int, float, float]:
    return -site.new_vehicles, site.lon, site.lat


def _select_independent_sites(
    candidates: DataFrame, max_sites: int, radius: float
) -> list[Row]:
    """Return the best candidate overall, plus each grid cell's best if no better candidate can overlap its coverage."""
    sort_key = struct(
        (-col("new_vehicles")).alias("rank"),
        "lon",
        "lat",
        "new_vehicles",
        "in_reach",
        *AXES,
    )
    best_per_cell = candidates.groupBy(*GRID_CELL_COLUMNS).agg(
        F.min(sort_key).alias("leader")
    )
    # Over-fetch because a town spans several grid cells. Collecting too few only costs an extra iteration.
    top_candidates = [
        row.leader
        for row in best_per_cell.orderBy("leader").limit(10 * max_sites).collect()
    ]
    positions = [[candidate[axis] for axis in AXES] for candidate in top_candidates]
    return [
        candidate
        for i, candidate in enumerate(top_candidates)
        if all(
            math.dist(positions[i], other) > _MIN_SEPARATION_FACTOR * radius
            for other in positions[:i]
        )
    ]


def _update_candidates(
    candidates: DataFrame, new_sites: list[Row], radius: float
) -> DataFrame:
    """Subtract the vehicles covered by `new_sites` from each marginal gain and drop candidates with no gain left.

    Every location with uncovered vehicles remains a candidate.
    """
    is_covered = reduce(
        or_, (is_within(radius, [site[axis] for axis in AXES]) for site in new_sites)
    )
    newly_covered = candidates.filter(is_covered & (col("uncovered") > 0))
    overlap = sum_weights_within_radius(
        candidates, newly_covered, "uncovered", radius
    ).withColumnRenamed("uncovered", "lost")
    return (
        candidates.withColumn(
            "uncovered", when(is_covered, 0).otherwise(col("uncovered"))
        )
        .join(overlap, ["lon", "lat"], "left")
        .withColumn("new_vehicles", col("new_vehicles") - zeroifnull("lost"))
        .filter(col("new_vehicles") > 0)
        .drop("lost")
    )
