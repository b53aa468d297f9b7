"""K-means clustering of vehicle locations into regions and of counties into segments."""

import logging
import math
from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    col,
    count,
    count_if,
    lit,
    var_pop,
)

from fleetlens.functions.vehicles import is_battery_electric, is_eligible
from fleetlens.operators.aggregates import count_by
from fleetlens.operators.filters import filter_not_null
from fleetlens.operators.reuse import checkpoint, checkpoint_and_measure
from fleetlens.plans.geography import with_coordinates
from fleetlens.schema import COUNTY_KEYS

logger = logging.getLogger(__name__)

# Training converges when no centre moves by more than this fraction of the data's standard deviation.
_TOLERANCE = 1e-4
_MAX_ITERATIONS = 200
_MAX_ATTEMPTS = 8


def location_clusters(registrations: DataFrame, regions: int = 20) -> DataFrame:
    """Fit `regions` cluster centres weighted by vehicle count, and assign each valid location to the nearest."""
    counts = count_by(registrations, ["vehicle_location"], "vehicles")
    locations = checkpoint(filter_not_null(with_coordinates(counts), "lon"))
    centres = fit_centres(locations, ["lon", "lat"], col("vehicles"), regions)
    cluster = col("cluster_no")
    return locations.withColumn(
        "cluster_no", nearest_centre(["lon", "lat"], centres)
    ).select(
        "vehicle_location",
        "vehicles",
        cluster,
        lit([lon for lon, _ in centres])
        .cast("array<double>")[cluster]
        .alias("centre_lon"),
        lit([lat for _, lat in centres])
        .cast("array<double>")[cluster]
        .alias("centre_lat"),
    )


def county_segments(
    registrations: DataFrame,
    n_segments: int = 4,
    min_vehicles: int = 30,
    min_recent_year: int = 2021,
) -> DataFrame:
    """Cluster counties, equally weighted, by their shares of battery-electric, eligible and recent vehicles."""
    conditions = {
        "battery_share": is_battery_electric(),
        "eligible_share": is_eligible(),
        "recent_share": col("model_year") >= min_recent_year,
    }
    shares = (
        (count_if(condition) / count("*")).alias(name)
        for name, condition in conditions.items()
    )
    counties = checkpoint(
        filter_not_null(registrations, *COUNTY_KEYS)
        .groupBy(*COUNTY_KEYS)
        .agg(count("*").alias("vehicles"), *shares)
        .filter(col("vehicles") >= min_vehicles)
    )
    centres = fit_centres(counties, list(conditions), lit(1), n_segments)
    return counties.withColumn("segment_no", nearest_centre(list(conditions), centres))


def fit_centres(
    points: DataFrame, feature_cols: Sequence[str], weight: Column, k: int
) -> list[tuple[float, ...]]:
    """Fit weighted k-means and return the `k` sorted centres, or the distinct points if there are at most `k`.

    An attempt that leaves an empty cluster or fails to converge is retried with a new seed and more initialisation
    steps. If every attempt fails, a warning is logged and the last attempt's centres are returned.
    """
    distinct_points, stats = checkpoint_and_measure(
        points.groupBy(*feature_cols)
        .agg(F.sum(weight).alias("weight"))
        .sortWithinPartitions(*feature_cols),
        points=count("*"),
        variance=sum(var_pop(name) for name in feature_cols),
    )
    if stats["points"] <= k:
        return sorted(
            tuple(row) for row in distinct_points.select(*feature_cols).take(k)
        )

    training_data = distinct_points.select(
        array_to_vector(array(*feature_cols)).alias("features"), "weight"
    )
    kmeans = KMeans(
        k=k,
        weightCol="weight",
        maxIter=_MAX_ITERATIONS,
        tol=_TOLERANCE * math.sqrt(stats["variance"]),
    )
    for attempt in range(_MAX_ATTEMPTS):
        model = kmeans.setSeed(attempt).setInitSteps(2 + attempt * k).fit(training_data)
        n_nonempty = sum(size > 0 for size in model.summary.clusterSizes)
        iterations = model.summary.numIter
        if n_nonempty == k and iterations < _MAX_ITERATIONS:
            break
    else:
        logger.warning(
            "k-means gave up with %d of %d centres in use, after %d iterations",
            n_nonempty,
            k,
            iterations,
        )
    return sorted(tuple(map(float, centre)) for centre in model.clusterCenters())


def nearest_centre(
    feature_cols: Sequence[str], centres: Sequence[Sequence[float]]
) -> Column:
    """Return the index of each row's nearest centre, breaking ties by lowest index."""
    if not centres:
        return lit(None).cast("int")
    distances = array(
        *(
            sum(
                (col(name) - coord) ** 2
                for name, coord in zip(feature_cols, centre, strict=True)
            )
            for centre in centres
        )
    )
    return (array_position(distances, array_min(distances)) - 1).cast("int")
