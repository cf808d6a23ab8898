"""Validate the models against brute-force results, known answers and held-out data."""

import math
import random
from datetime import date
from uuid import uuid4

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import array, col, lit, when

from gridtally import queries
from gridtally.functions.time import QUARTER_HOUR, utc
from gridtally.models.anomalies import compute_anomaly_scores
from gridtally.models.baseline import fit_baselines
from gridtally.models.faults import score_visits, train_fault_model, with_fault_features
from gridtally.models.forecast import forecast_day
from gridtally.models.limits import compute_clipped_limits
from gridtally.models.load_shapes import segment_meters
from gridtally.models.long_gaps import estimate_long_gaps, resample_to_quarter_hours
from gridtally.operators.neighbours import nearest_neighbours
from gridtally.plain_sql import with_definitions
from gridtally.plans.readings import get_current_values, with_time_keys
from gridtally.sources.inputs import Inputs
from gridtally.sources.tables import Table
from tests.comparing import assert_same_rows, collect_rows, run_sql
from tests.made_up import (
    INF,
    NAN,
    at,
    date_at,
    frame,
    generate_edge_case_tables,
    write_tables,
)


def select(sql, data_dir):
    return run_sql(with_definitions(sql), data_dir).to_pandas()


def readings(spark, rows):
    schema = "meter_id bigint, reading_timestamp timestamp, reading_value double"
    return with_time_keys(frame(spark, rows, schema))


def compute_expected_profiles(data_dir):
    means = select(
        "FROM readings WHERE reading_value BETWEEN 10 AND 500", data_dir
    ).pivot_table("reading_value", "meter_id", "reading_hour")
    return means.div(means.mean(axis=1), axis=0).dropna()


def pairwise_distances(left, right):
    return np.linalg.norm(np.asarray(left)[:, None] - np.asarray(right)[None], axis=2)


def compute_roc_auc(scores, is_faulty):
    positives = scores[is_faulty].to_numpy()[:, None]
    negatives = scores[~is_faulty].to_numpy()
    return (positives > negatives).mean() + (positives == negatives).mean() / 2


def compute_neighbour_recall(neighbours, vectors):
    """Validate the ranks, uniqueness and distances of each point's neighbours, and return recall@5."""
    exact_distances = pairwise_distances(vectors, vectors)
    np.fill_diagonal(exact_distances, INF)
    neighbours = neighbours.sort_values(["id", "distance", "neighbour"])
    rows, columns = (
        vectors.index.get_indexer(neighbours[name]) for name in ("id", "neighbour")
    )
    k = min(5, len(vectors) - 1)
    assert neighbours["rank_no"].tolist() == list(range(1, k + 1)) * len(vectors)
    assert not neighbours.duplicated(["id", "neighbour"]).any()
    np.testing.assert_allclose(
        neighbours["distance"], exact_distances[rows, columns], atol=1e-9
    )
    return (
        neighbours["distance"] <= np.sort(exact_distances)[rows, k - 1] + 1e-9
    ).mean()


class TestPeers:
    def test_peers_are_the_nearest_profiles(self, spark, medium_dir):
        peers = queries.similar_load_meters(spark, medium_dir).toPandas()
        peers = peers.rename(columns={"meter_id": "id", "peer_id": "neighbour"})
        assert (
            compute_neighbour_recall(peers, compute_expected_profiles(medium_dir))
            >= 0.95
        )

    @pytest.mark.parametrize("size", [2, 4, 900])
    def test_recall_on_random_vectors_with_duplicates(self, spark, size):
        vectors = np.random.default_rng(0).normal(size=(size, 24))
        vectors[: size // 3] = vectors[0]
        points = spark.createDataFrame(
            list(enumerate(vectors.tolist())), "id bigint, vector array<double>"
        )
        neighbours = nearest_neighbours(points, 5, shard_points=100).toPandas()
        assert compute_neighbour_recall(neighbours, pd.DataFrame(vectors)) >= 0.95


class TestSegments:
    def test_segments_are_compact_and_centroids_are_persisted(
        self, spark, medium_dir, tmp_path
    ):
        profiles = compute_expected_profiles(medium_dir)
        result = queries.load_shape_clusters(
            spark, medium_dir, str(tmp_path)
        ).toPandas()
        result = result.set_index("meter_id").sort_index()
        assert result.index.equals(profiles.index)

        centroids = profiles.groupby(result["segment"]).mean()
        assert centroids.index.tolist() == [0, 1, 2, 3]
        centroid_distances = pairwise_distances(profiles, centroids)
        assigned_distances = centroid_distances[
            np.arange(len(result)), result["segment"]
        ]
        np.testing.assert_allclose(result["distance"], assigned_distances, atol=1e-9)
        assert (assigned_distances <= centroid_distances.min(axis=1)).mean() >= 0.98
        assert (assigned_distances**2).sum() <= 0.4 * (
            pairwise_distances(profiles, [profiles.mean()]) ** 2
        ).sum()

        stored_counts = collect_rows(
            Table(spark, tmp_path).read().select("segment", "meters")
        )
        assert stored_counts == list(result.groupby("segment").size().items())

    @pytest.mark.parametrize("shapes", [1, 3, 4])
    def test_each_distinct_profile_gets_its_own_segment(self, spark, tmp_path, shapes):
        first_values = [1.0] * 200 + [2.0, 1.000001, 1.000002][: shapes - 1]
        rows = [
            (meter, [value] + [1.0] * 23) for meter, value in enumerate(first_values)
        ]
        profiles = spark.createDataFrame(rows, "meter_id bigint, profile array<double>")
        result = segment_meters(profiles, Table(spark, tmp_path)).toPandas()
        assert sorted(result["segment"].unique()) == list(range(shapes))
        assert result["distance"].max() < 1e-9


class TestLimits:
    def test_limits_match_reference_sigma_clipping(self, spark, any_group_size):
        rng = random.Random(0)
        values_by_meter = {
            1: [rng.gauss(100, 5) for _ in range(300)]
            + [130.0, 170.0, 1e4, 1e12, -40.0],
            2: [20.0] * 50 + [20.004, 21.0, NAN, INF, None],
            3: [7.0],
            4: [NAN, None],
        }
        expected = []
        for meter, values in list(values_by_meter.items())[:3]:
            finite = inliers = np.array(
                [v for v in values if v is not None and math.isfinite(v)]
            )
            passes = 0
            while not (
                is_inlier := abs(inliers - inliers.mean()) <= 3 * inliers.std() + 0.005
            ).all():
                inliers, passes = inliers[is_inlier], passes + 1
            counts = (len(inliers), len(finite) - len(inliers))
            expected.append(
                (meter, passes, *counts, inliers.mean(), inliers.min(), inliers.max())
            )

        rows = [
            (m, at(minutes=i), v)
            for m, values in values_by_meter.items()
            for i, v in enumerate(values)
        ]
        np.testing.assert_allclose(
            collect_rows(compute_clipped_limits(readings(spark, rows))), expected
        )
        assert expected[0][1] >= 3


class TestBaseline:
    def test_fit_matches_least_squares(self, spark, small_dir):
        points = select(
            """FROM readings WHERE reading_value BETWEEN 10 AND 500
               AND reading_date BETWEEN '2024-02-26' AND '2024-03-07'""",
            small_dir,
        )
        expected = []
        for meter, group in points.groupby("meter_id"):
            if len(group) >= 96 and group.reading_date.nunique() >= 3:
                t = (group.reading_timestamp - utc(2024, 2, 26)) / pd.Timedelta(days=1)
                features = np.stack(
                    [t**0, t, np.sin(2 * np.pi * t), np.cos(2 * np.pi * t)], axis=1
                )
                expected.append(
                    (
                        meter,
                        len(group),
                        *np.linalg.lstsq(features, group.reading_value)[0],
                    )
                )
        fitted = collect_rows(queries.meter_baseline_fit(spark, small_dir))
        np.testing.assert_allclose(fitted, expected, rtol=0, atol=1e-8)

    def test_fits_only_meters_with_sufficient_time_coverage(self, spark):
        def value_at(t):
            return (
                100
                + 2 * t
                + 30 * math.sin(2 * math.pi * t)
                - 10 * math.cos(2 * math.pi * t)
            )

        meter_ticks = {
            1: range(0, 288, 3),
            2: range(0, 285, 3),
            3: range(192),
            4: [tick for tick in range(288) if tick % 96 < 44],
        }
        rows = [
            (m, at() + i * QUARTER_HOUR, value_at(i / 96))
            for m, ticks in meter_ticks.items()
            for i in ticks
        ]
        rows += [(1, at(minutes=1), NAN), (1, at(minutes=2), 9.0), (1, at(-1), 50.0)]
        fitted = collect_rows(
            fit_baselines(readings(spark, rows), date_at(0), date_at(100))
        )
        np.testing.assert_allclose(fitted, [(1, 96, 100, 2, 30, -10)])


class TestForecast:
    def test_forecast_beats_the_baseline(self, spark, medium_dir):
        result = queries.meter_day_ahead_forecast(spark, medium_dir).toArrow()
        expected = """
            SELECT meter_id, wanted::INT AS reading_hour,
                   avg(reading_value) FILTER (hour = wanted AND NOT past) AS actual_value,
                   coalesce(avg(reading_value) FILTER (hour = wanted AND past),
                            avg(reading_value) FILTER (past)) AS baseline_value
            FROM (SELECT meter_id, reading_value, reading_hour AS hour, unnest(range(24)) AS wanted,
                         reading_date < '2024-03-06' AS past
                  FROM readings
                  WHERE reading_value BETWEEN 10 AND 500 AND reading_date <= '2024-03-06')
            GROUP BY meter_id, wanted HAVING bool_or(past)"""
        expected = run_sql(with_definitions(expected), medium_dir)
        assert_same_rows(result.drop_columns("forecast_value"), expected)

        result = result.to_pandas()
        assert np.isfinite(result.forecast_value).all()
        errors = result[["forecast_value", "baseline_value"]].sub(
            result.actual_value, axis=0
        )
        forecast_error, baseline_error = errors.abs().mean()
        assert forecast_error < 0.95 * baseline_error

    def test_future_readings_do_not_leak_into_forecast(self, spark, odd_dir):
        values = get_current_values(Inputs(spark, odd_dir).deliveries())
        history = values.where(col("reading_date") < date_at(2))
        full_forecast = forecast_day(values, date_at(2))
        history_forecast = forecast_day(history, date_at(2))
        assert_same_rows(
            full_forecast.drop("actual_value"), history_forecast.drop("actual_value")
        )
        assert np.isfinite(full_forecast.toPandas().forecast_value).all()


class TestFaults:
    def test_saved_model_ranks_held_out_faults_higher(
        self, spark, medium_dir, tmp_path
    ):
        model_dir = str(tmp_path / "model")
        scores = queries.meter_fault_classifier(spark, medium_dir, model_dir)
        inputs = Inputs(spark, medium_dir)
        visits = inputs.table("meter_inspections").dropna(subset="meter_id")
        visits = visits.where(visits.inspection_date >= date(2024, 3, 3))

        labelled = scores.join(visits.dropna(), "inspection_id").toPandas()
        assert compute_roc_auc(labelled.fault_score, labelled.faulty) >= 0.85

        features_df = with_fault_features(
            visits.drop("faulty"), get_current_values(inputs.deliveries())
        )
        assert_same_rows(score_visits(features_df, model_dir), scores)

    def test_scores_ignore_held_out_labels_and_future_readings(
        self, spark, odd_dir, tmp_path
    ):
        tables = generate_edge_case_tables(seed=1)
        tables["meter_inspections"] = [
            (
                *visit,
                not faulty if visit[2] and visit[2] >= date(2024, 3, 3) else faulty,
            )
            for *visit, faulty in tables["meter_inspections"]
        ]
        tables["iot_source_1"] += [
            (1, at(9, hour), 11.0, "A", at(10)) for hour in range(24)
        ]
        scores = queries.meter_fault_classifier(spark, odd_dir).toArrow()
        rescored_df = queries.meter_fault_classifier(
            spark, write_tables(tmp_path, tables)
        )
        assert_same_rows(rescored_df, scores)
        assert scores.num_rows and scores.to_pandas().fault_score.between(0, 1).all()

    @pytest.mark.parametrize("faulty", [False, True])
    def test_single_class_training_predicts_that_class(self, spark, tmp_path, faulty):
        visits = spark.range(3).select(array(col("id") / 2).alias("features"))
        train_fault_model(
            visits.withColumn("faulty", lit(faulty)), str(tmp_path / "model")
        )
        assert (
            collect_rows(score_visits(visits, str(tmp_path / "model")))
            == [(float(faulty),)] * 3
        )


class TestStoredFaultModel:
    def test_reuses_saved_model_unless_retrain_is_set(self, spark, tmp_path):
        def score(label, **options):
            visits = [(1, 1, date_at(0), label), (2, 1, date_at(9), None)]
            data_dir = write_tables(
                tmp_path / uuid4().hex, {"meter_inspections": visits}
            )
            scored_df = queries.meter_fault_classifier(
                spark, data_dir, f"{tmp_path}/model", **options
            )
            return scored_df.first().fault_score

        assert [score(True), score(False), score(False, retrain=True)] == [1, 1, 0]


@pytest.mark.parametrize("huge", [1e200, -1.7e308])
def test_clips_value_that_overflows_when_squared(spark, any_group_size, huge):
    rows = [(1, at(hours=n), 100.0 + n % 9) for n in range(99)] + [(1, at(-1), huge)]
    limits = collect_rows(compute_clipped_limits(readings(spark, rows)))
    assert limits == [(1, 1, 99, 1, pytest.approx(104), 100, 108)]


class TestAnomalies:
    def test_unsupervised_scores_rank_faulty_days_higher(self, spark, medium_dir):
        scores = queries.meter_day_anomaly_scores(spark, medium_dir).toPandas()
        visits = select("FROM meter_inspections", medium_dir).dropna()
        labelled = scores.merge(
            visits.rename(columns={"inspection_date": "reading_date"})
        )
        assert (
            compute_roc_auc(labelled.anomaly_score, labelled.faulty.astype(bool))
            >= 0.85
        )

    def test_every_edge_case_meter_day_has_finite_score(self, spark, odd_dir):
        scores = queries.meter_day_anomaly_scores(spark, odd_dir).toArrow()
        meter_days_sql = with_definitions(
            "SELECT DISTINCT meter_id, reading_date FROM readings"
        )
        assert_same_rows(
            scores.select(["meter_id", "reading_date"]),
            run_sql(meter_days_sql, odd_dir),
        )
        assert np.isfinite(scores["anomaly_score"]).all()

    def test_tampered_day_has_high_score_and_level_signal(self, spark, medium_dir):
        inputs = Inputs(spark, medium_dir)
        top_meters_sql = """SELECT meter_id FROM readings WHERE reading_date = '2024-02-28'
                     GROUP BY meter_id HAVING count(*) = 96 ORDER BY min(reading_value) DESC"""
        meter = int(select(top_meters_sql, medium_dir).meter_id[0])
        is_tampered = (col("meter_id") == meter) & (col("reading_date") == date_at(0))
        values = get_current_values(inputs.deliveries()).withColumn(
            "reading_value", col("reading_value") * when(is_tampered, 0.3).otherwise(1)
        )
        factors = inputs.table("meter_voltage")
        topology = inputs.table("meter_topology")
        scores = compute_anomaly_scores(values, factors, topology)
        tampered_row = scores.where(is_tampered).first()
        assert tampered_row.main_signal == "level"
        assert tampered_row.anomaly_score > scores.toPandas().anomaly_score.quantile(
            0.95
        )


class TestLongGaps:
    def test_held_out_estimates_beat_linear_interpolation(self, spark, medium_dir):
        inputs = Inputs(spark, medium_dir)
        actuals = select(
            "FROM readings WHERE reading_value BETWEEN 10 AND 500", medium_dir
        )
        meters = random.Random(0).sample(sorted(actuals.meter_id.unique().tolist()), 25)
        start, end = at(0, 5), at(0, 16)
        is_held_out = col("meter_id").isin(meters) & col("reading_timestamp").between(
            start, end
        )
        observed_df = resample_to_quarter_hours(
            inputs.deliveries().where(~is_held_out)
        ).where(~col("wrong_clock"))
        estimates = estimate_long_gaps(observed_df, inputs.table("meter_topology"))

        actuals = actuals.sort_values("reading_timestamp")
        masked_values = actuals.reading_value.mask(
            actuals.reading_timestamp.between(start, end)
        )
        actuals["line"] = masked_values.groupby(actuals.meter_id).transform(
            pd.Series.interpolate
        )
        joined = actuals.merge(estimates.where(is_held_out).toArrow().to_pandas())
        errors = (
            joined[["estimated_value", "line"]]
            .sub(joined.reading_value, axis=0)
            .abs()
            .mean()
        )
        assert len(joined) > 500
        assert errors.estimated_value < 0.5 * errors.line
        assert errors.estimated_value < 0.15 * joined.reading_value.mean()

    def test_fills_only_long_gaps_between_valid_readings(self, spark, tmp_path):
        ticks = [0, 9, 19, 20]
        rows = [(1, at() + tick * QUARTER_HOUR, 50.0, "A", at(1)) for tick in ticks]
        rows += [
            (1, at() + 12 * QUARTER_HOUR, NAN, "A", at(1)),
            (1, at(minutes=320), 50.0, "A", at(1)),
        ]
        rows += [
            (1, utc(2001, 1, 1), 50.0, "A", at(1)),
            (1, utc(2031, 1, 1), 50.0, "A", at(1)),
        ]
        result = queries.long_gap_estimation(
            spark, write_tables(tmp_path, {"iot_source_2": rows})
        )
        assert collect_rows(
            result, "reading_timestamp", "estimated_value", "gap_ticks"
        ) == [(at() + tick * QUARTER_HOUR, 50.0, 9) for tick in range(10, 19)]

    def test_above_range_meter_is_estimated_from_its_own_values(self, spark, tmp_path):
        rows = [(1, at() + tick * QUARTER_HOUR, 600.0, "A", at(1)) for tick in (0, 12)]
        result = queries.long_gap_estimation(
            spark, write_tables(tmp_path, {"iot_source_1": rows})
        )
        assert collect_rows(result, "estimated_value") == [(600.0,)] * 11

    def test_settlement_keeps_unaligned_and_late_arriving_readings(
        self, spark, tmp_path
    ):
        def make_row(meter, minutes, value, arrival=at(1)):
            return meter, at(minutes=minutes), value, "A", arrival

        clock_skewed = [
            make_row(1, 3, 20.0),
            make_row(1, 18, 30.0),
            make_row(1, 48, 50.0),
        ]
        high_frequency = [
            make_row(2, 0.01, 400.0),
            make_row(2, 7, 300.0),
            make_row(2, 8, 9_999.0),
            make_row(2, 15, 10.0),
        ]
        late = [
            make_row(3, 0, 50.0),
            make_row(3, 15, 400.0, at(366)),
            make_row(3, 30, 50.0),
        ]
        late.append((3, utc(2001, 1, 1), 70.0, "A", at(1)))
        above_range = [make_row(4, 0, 600.0), make_row(4, 30, 700.0)]
        backfilled = [
            make_row(5, 15 * n, value, at(900))
            for n, value in enumerate([20.0, 0.0, 40.0])
        ]
        rows = clock_skewed + high_frequency + late + above_range + backfilled
        series = queries.settlement_series(
            spark, write_tables(tmp_path, {"iot_source_1": rows})
        )
        assert collect_rows(series) == [
            (1, at(), 20.0, "actual"),
            (1, at(minutes=15), 30.0, "actual"),
            (1, at(minutes=30), 40.0, "interpolated"),
            (1, at(minutes=45), 50.0, "actual"),
            (2, at(), 700.0, "actual"),
            (2, at(minutes=15), 10.0, "actual"),
            (3, utc(2001, 1, 1), 70.0, "wrong_clock"),
            (3, at(), 50.0, "actual"),
            (3, at(minutes=15), 400.0, "actual"),
            (3, at(minutes=30), 50.0, "actual"),
            (4, at(), 600.0, "implausible"),
            (4, at(minutes=15), 650.0, "interpolated"),
            (4, at(minutes=30), 700.0, "implausible"),
            (5, at(), 20.0, "actual"),
            (5, at(minutes=15), 30.0, "interpolated"),
            (5, at(minutes=30), 40.0, "actual"),
        ]

    @pytest.mark.parametrize("tables", ["odd_dir", "medium_dir"])
    def test_settlement_has_no_gaps_and_reconciles_with_readings(
        self, spark, request, tables
    ):
        data_dir = request.getfixturevalue(tables)
        series = queries.settlement_series(spark, data_dir).toArrow().to_pandas()
        plausible = select(
            "FROM readings WHERE reading_value BETWEEN 10 AND 500", data_dir
        )
        measured = series[series.quality.isin(["actual", "wrong_clock"])]
        assert measured.groupby("meter_id").value.sum().to_dict() == pytest.approx(
            plausible.groupby("meter_id").reading_value.sum().to_dict()
        )
        timeline = series[series.quality != "wrong_clock"].sort_values(
            "reading_timestamp"
        )
        assert (
            timeline.groupby("meter_id").reading_timestamp.diff().dropna()
            == QUARTER_HOUR
        ).all()
        assert (series.value > 0).all()
