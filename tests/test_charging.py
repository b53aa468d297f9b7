"""Compare the charging site plan with a brute-force greedy selection based on pairwise distances."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from fleetlens.operators.proximity import (
    km_to_chord_length,
    sum_weights_within_radius,
    with_position,
)
from fleetlens.plans import queries
from fleetlens.plans.charging import charging_site_plan
from fleetlens.sources.tables import literal_table
from tests.support import assert_same_rows, read_rows, table, make_vehicle


def find_neighbours(points, radius_km):
    """For each point, yield the indexes of all points within the radius, using haversine distance."""
    lon, lat = np.radians(points).T
    for origin_lon, origin_lat in zip(lon, lat):
        band = np.flatnonzero(np.abs(lat - origin_lat) <= 1.01 * radius_km / 6371)
        lon_term = (
            np.cos(origin_lat)
            * np.cos(lat[band])
            * np.sin((lon[band] - origin_lon) / 2) ** 2
        )
        yield band[
            2
            * 6371
            * np.arcsin(np.sqrt(np.sin((lat[band] - origin_lat) / 2) ** 2 + lon_term))
            <= radius_km
        ]


def brute_force_site_plan(locations, max_sites, radius_km):
    parsed = (
        re.fullmatch(r"POINT \((-?\d+(?:\.\d+)?) (-?\d+(?:\.\d+)?)\)", text or "")
        for text in locations
    )
    counts = Counter((float(match[1]), float(match[2])) for match in parsed if match)
    points = sorted(
        (lon, lat) for lon, lat in counts if abs(lon) <= 180 and abs(lat) <= 90
    )
    neighbours = list(find_neighbours(points, radius_km))
    vehicles = np.array([counts[point] for point in points])
    uncovered, plan = vehicles.copy(), []
    while len(plan) < max_sites and uncovered.any():
        gains = [uncovered[indexes].sum() for indexes in neighbours]
        best = np.argmax(gains)
        uncovered[neighbours[best]] = 0
        coverage = 1 - uncovered.sum() / vehicles.sum()
        plan.append(
            (
                len(plan) + 1,
                *points[best],
                vehicles[neighbours[best]].sum(),
                gains[best],
                float(coverage),
            )
        )
    return plan


def test_site_plan_matches_brute_force_on_sample_data(spark, sample_dir):
    locations = [
        row["vehicle_location"] for row in read_rows(sample_dir, "registrations")
    ]
    assert_same_rows(
        queries.charging_site_plan(spark, sample_dir),
        brute_force_site_plan(locations, 20, 5),
    )


@pytest.mark.parametrize("sites", [3, 50])
def test_site_plan_handles_ties_poles_antimeridian_and_full_coverage(spark, sites):
    points = [
        "179.99 0",
        "-179.99 0",
        "0 89.99",
        "180 89.99",
        "-0 0",
        "0.0 0",
        "0 91",
        "30 30",
        "30 -30",
    ]
    points += [f"{10 + step * 0.06:.2f} 0" for step in range(8)]
    locations = [None, *(f"POINT ({point})" for point in points)]
    plan = charging_site_plan(
        table(spark, [make_vehicle(vehicle_location=text) for text in locations]),
        sites,
        8,
    )
    assert_same_rows(plan, brute_force_site_plan(locations, sites, 8))


@pytest.mark.usefixtures("as_if_huge")
def test_splitting_skewed_grid_cells_preserves_sums(spark):
    rng = random.Random(3)
    points = [(rng.gauss(-122, 0.1), rng.gauss(47, 0.1)) for _ in range(400)]
    df = literal_table(
        spark, [(*point, 1) for point in points], "lon double, lat double, n int"
    )
    positions = with_position(df, km_to_chord_length(5))
    expected = [
        (*point, len(neighbours))
        for point, neighbours in zip(points, find_neighbours(points, 5))
    ]
    assert_same_rows(
        sum_weights_within_radius(
            positions, positions, "n", km_to_chord_length(5), points_per_part=3
        ),
        expected,
    )
