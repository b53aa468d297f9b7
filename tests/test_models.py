"""Tests for the ML models: known results on synthetic data, and error metrics on the sample tables."""

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, when

from fleetlens import schema
from fleetlens.models import queries
from fleetlens.models.clustering import county_segments, location_clusters
from fleetlens.models.estimation import (
    GROUP,
    HELD_OUT_YEAR,
    estimate_range,
    expected_eligible_share,
)
from fleetlens.models.saturation import adoption_saturation_fit
from fleetlens.sources import tables
from fleetlens.sources.tables import literal_table
from tests.support import assert_same_rows, rows_of, table, make_vehicle

SHARES = ["battery_share", "eligible_share", "recent_share"]


def squared_distances(points, centroids):
    """Return squared Euclidean distances, with one row per point and one column per centroid."""
    return ((np.asarray(points)[:, None] - np.asarray(centroids)[None]) ** 2).sum(
        axis=2
    )


def scatter(points, weights=None):
    """Return the weighted sum of squared distances from the points to their centroid."""
    weights = np.ones(len(points)) if weights is None else np.asarray(weights)
    return (
        weights
        @ squared_distances(points, [np.average(points, axis=0, weights=weights)])[:, 0]
    )


class TestLocationClusters:
    def test_converges_to_twenty_compact_clusters(self, spark, sample_dir):
        pdf = queries.location_clusters(spark, sample_dir).toPandas()
        points = pdf.vehicle_location.str.extract(r"\((\S+) (\S+)\)").astype(float)
        centroids = (
            pdf[["cluster_no", "centre_lon", "centre_lat"]]
            .drop_duplicates()
            .sort_values("cluster_no")
        )
        assert list(centroids.cluster_no) == list(range(20))

        distances = squared_distances(points, centroids[["centre_lon", "centre_lat"]])
        assigned_distances = distances[pdf.index, pdf.cluster_no]
        assert assigned_distances == pytest.approx(distances.min(axis=1))

        cost = pdf.vehicles @ assigned_distances
        updated_cost = sum(
            scatter(points.loc[group.index], group.vehicles)
            for _, group in pdf.groupby("cluster_no")
        )
        assert updated_cost >= 0.98 * cost
        assert cost <= 0.03 * scatter(points, pdf.vehicles)

    def test_small_input_uses_distinct_parsed_points_as_centroids(self, spark):
        locations = ["POINT (1 2)"] * 2 + [
            "POINT (1.0 2.00)",
            "POINT (-0 0)",
            "POINT (0 0)",
            "POINT (0 91)",
            None,
        ]
        clusters_df = location_clusters(
            table(spark, [make_vehicle(vehicle_location=wkt) for wkt in locations])
        )
        assert_same_rows(
            clusters_df,
            [
                ("POINT (-0 0)", 1, 0, 0.0, 0.0),
                ("POINT (0 0)", 1, 0, 0.0, 0.0),
                ("POINT (1 2)", 2, 1, 1.0, 2.0),
                ("POINT (1.0 2.00)", 1, 1, 1.0, 2.0),
            ],
        )

    def test_outliers_do_not_cause_empty_clusters(self, spark):
        nearby_points = [f"POINT (0.{i:06} 0)" for i in range(18)]
        locations = [*nearby_points, "POINT (100 0)", "POINT (10 0)", "POINT (1 0)"]
        clusters_df = location_clusters(
            table(spark, [make_vehicle(vehicle_location=wkt) for wkt in locations])
        )
        assert {row.cluster_no for row in clusters_df.collect()} == set(range(20))

    def test_logs_failure_to_converge(self, spark, caplog, monkeypatch):
        monkeypatch.setattr("fleetlens.models.clustering._MAX_ITERATIONS", 1)
        monkeypatch.setattr("fleetlens.models.clustering._MAX_ATTEMPTS", 1)
        location_clusters(
            table(
                spark,
                [make_vehicle(vehicle_location=f"POINT ({lon} 0)") for lon in range(9)],
            ),
            regions=2,
        )
        assert "k-means gave up" in caplog.text


class TestCountySegments:
    def test_converges_to_four_segments_explaining_most_variance(
        self, spark, sample_dir
    ):
        pdf = queries.county_segments(spark, sample_dir).toPandas()
        segments = pdf.groupby("segment_no")[SHARES]
        assert list(segments.groups) == [0, 1, 2, 3]

        distances = np.sqrt(squared_distances(pdf[SHARES], segments.mean()))
        assert (
            distances[pdf.index, pdf.segment_no] <= distances.min(axis=1) + 0.02
        ).all()
        assert segments.apply(scatter).sum() <= 0.45 * scatter(pdf[SHARES])

    def test_shares_include_all_rows_of_counties_meeting_min_size(self, spark):
        row_with_nulls = make_vehicle(
            ev_type=None, cafv_eligibility=None, model_year=None
        )
        rows = (
            [make_vehicle(model_year=2021)] * 3
            + [make_vehicle()] * 12
            + [row_with_nulls] * 15
        )
        rows += [make_vehicle(county="Small")] * 29 + [make_vehicle(county=None)] * 30
        assert rows_of(county_segments(table(spark, rows))) == [
            ("WA", "Alder", 30, 0.5, 0.5, 0.1, 0)
        ]


class TestEstimation:
    @staticmethod
    def held_out_errors(predictions_df, data_dir, label_fn):
        """Return the holdout MSE of the predictions and of a baseline that predicts the holdout mean per EV type."""
        pdf = (
            pd.read_parquet(f"{data_dir}/registrations.parquet")
            .assign(label=label_fn)
            .dropna(subset="label")
        )
        held_out = pdf[pdf.model_year == HELD_OUT_YEAR].merge(
            predictions_df.toPandas(), "left", list(GROUP)
        )
        type_means = held_out.groupby("ev_type", dropna=False).label.transform("mean")
        estimates = (held_out[predictions_df.columns[-1]], type_means)
        return [
            ((held_out.label - estimate) ** 2).mean(skipna=False)
            for estimate in estimates
        ]

    def test_range_model_beats_baseline_and_saves_matching_metrics(
        self, spark, sample_dir, tmp_path
    ):
        predictions_df = estimate_range(
            tables.registrations(spark, sample_dir), str(tmp_path)
        )
        mse, baseline_mse = self.held_out_errors(
            predictions_df,
            sample_dir,
            lambda pdf: pdf.electric_range.where(pdf.electric_range.between(1, 400)),
        )
        assert math.sqrt(mse) <= 0.7 * math.sqrt(baseline_mse)

        evaluation = spark.read.parquet(f"{tmp_path}/evaluation").first()
        assert (evaluation.rmse**2, evaluation.baseline_rmse**2) == pytest.approx(
            (mse, baseline_mse)
        )

    def test_eligibility_model_beats_baseline(self, spark, sample_dir):
        mse, baseline_mse = self.held_out_errors(
            queries.eligibility_model(spark, sample_dir),
            sample_dir,
            lambda pdf: pdf.cafv_eligibility.map(
                {schema.ELIGIBLE: 1, schema.NOT_ELIGIBLE: 0}
            ),
        )
        assert mse <= 0.6 * baseline_mse

    def test_expected_share_recovers_years_with_masked_labels(self, spark, sample_dir):
        registrations_df = tables.registrations(spark, sample_dir)
        masked_label = when(col("model_year") >= 2019, schema.NOT_RESEARCHED).otherwise(
            col("cafv_eligibility")
        )
        observed, estimated = (
            {row.model_year: row for row in expected_eligible_share(df).collect()}
            for df in (
                registrations_df,
                registrations_df.withColumn("cafv_eligibility", masked_label),
            )
        )
        for year in (2019, 2020):
            assert (estimated[year].unresearched, estimated[year].recorded_share) == (
                observed[year].total,
                0,
            )
            assert estimated[year].expected_share == pytest.approx(
                observed[year].recorded_share, abs=0.05
            )

    def test_expected_share_derives_years_from_data(self, spark):
        rows = [make_vehicle(model_year=2023)] * 500 + [
            make_vehicle(model_year=2024, cafv_eligibility=None)
        ] * 900
        rows += [make_vehicle(model_year=-(2**31), model="ANCIENT")]
        assert rows_of(expected_eligible_share(table(spark, rows))) == [
            (2023, 500, 0, 1, 1),
            (2024, 900, 900, 0, 1),
        ]

    def test_held_out_labels_do_not_leak_into_predictions(
        self, spark, awkward_dir, tmp_path
    ):
        registrations_df = tables.registrations(spark, awkward_dir)
        modified_range = when(col("model_year") == HELD_OUT_YEAR, 399).otherwise(
            col("electric_range")
        )
        before_df = estimate_range(registrations_df, f"{tmp_path}/before")
        after_df = estimate_range(
            registrations_df.withColumn("electric_range", modified_range),
            f"{tmp_path}/after",
        )
        assert_same_rows(
            before_df.drop("labelled_rows"), after_df.drop("labelled_rows")
        )
        assert all(1 <= row.predicted_range <= 400 for row in before_df.collect())

    def test_unseen_models_are_estimated_from_similar_vehicles(self, spark, tmp_path):
        hybrid = make_vehicle(
            make="OTHER", ev_type=schema.PLUG_IN_HYBRID, electric_range=20
        )
        unseen = [
            make_vehicle(model="NEW", electric_range=0),
            hybrid | {"make": None, "model": "NAMELESS", "electric_range": 0},
            make_vehicle(model="STRANGE", ev_type=None, electric_range=0),
        ]
        result_df = estimate_range(
            table(spark, [make_vehicle(), hybrid] * 50 + unseen), str(tmp_path)
        )
        predictions = dict(
            rows_of(
                result_df.where("labelled_rows = 0").select("model", "predicted_range")
            )
        )
        assert predictions == pytest.approx(
            {"NEW": 200, "NAMELESS": 20, "STRANGE": 110}, abs=2
        )

    def test_predictions_are_null_without_training_data(self, spark, tmp_path):
        rows = [
            make_vehicle(electric_range=0),
            make_vehicle(model_year=HELD_OUT_YEAR),
            make_vehicle(model_year=1996),
        ]
        result_df = estimate_range(table(spark, rows), str(tmp_path))
        assert_same_rows(
            result_df.drop("make", "model", "ev_type"),
            [(2019, 1, 1, None), (2020, 1, 0, None)],
        )


def test_saturation_fit_recovers_logistic_curve_and_flags_unfittable_counties(spark):
    years = range(2008, 2025)
    fleets = {
        "Levelling": [
            round(2000 / (1 + math.exp(-0.6 * (year - 2019)))) for year in years
        ],
        "Uncounted": [
            round(300 / (1 + math.exp(-0.5 * (year - 2018)))) for year in years
        ],
        "Booming": [round(1.65 ** (year - 2008)) for year in years],
        "Young": [max(0, year - 2021) for year in years],
    }
    rows = [
        make_vehicle(county=county, model_year=int(year))
        for county, cumulative_counts in fleets.items()
        for year in np.repeat(years, np.diff(cumulative_counts, prepend=0))
    ]
    tracts_df = literal_table(
        spark,
        [(1, "WA", "Levelling", 4000), (2, "WA", "Booming", 4000)],
        schema.CENSUS_TRACTS_SCHEMA,
    )
    fits = {
        fit.county: fit
        for fit in adoption_saturation_fit(
            table(spark, rows), tracts_df, min_year_rows=1
        ).collect()
    }

    assert [fits[county].fit_status for county in fleets] == ["fitted"] * 2 + [
        "no_slowdown_yet",
        "too_little_history",
    ]
    assert (fits["Young"].vehicles, fits["Young"].ceiling) == (3, None)
    assert (fits["Booming"].ceiling, fits["Booming"].level_off_year) == (None, None)
    assert fits["Uncounted"].ceiling == pytest.approx(300, rel=0.02)
    curve = fits["Levelling"]
    assert curve.vehicles == fleets["Levelling"][-1]
    assert (curve.ceiling, curve.growth_rate) == pytest.approx((2000, 0.6), rel=0.02)
    assert curve.ceiling_per_1000_households == pytest.approx(500, rel=0.02)
    assert (curve.midpoint_year, curve.level_off_year) == pytest.approx(
        (2019, 2019 + math.log(9) / 0.6), abs=0.1
    )
    assert curve.r_squared > 0.999
