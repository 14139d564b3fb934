"""Test model accuracy on held-out races and handling of edge cases and missing data."""

from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from gridledger.plans.analytics import audiences, predictions
from gridledger.plans.views_sql import ATTENDANCE, RACE_RESULTS, RACES
from gridledger.sources.inputs import read_inputs
from tests.support import assert_same_rows, at, run_sql, collect_sorted_tuples

CUTOFF = "TIMESTAMPTZ '2024-07-01 00:00:00+00'"
BEFORE_ANY_RACE = "2000-01-01 00:00:00+00:00"


@pytest.fixture(scope="module")
def large_dir(data_root):
    return str(data_root / "sf0.1")


def area_under_roc(labels, scores):
    positives = labels.sum()
    negatives = (~labels).sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


def get_series_by_driver(data_dir, condition):
    sql = f"SELECT cust_id, series_id FROM {ATTENDANCE} WHERE series_id IS NOT NULL AND {condition}"
    series_by_driver = defaultdict(set)
    for row in run_sql(data_dir, sql).to_pylist():
        series_by_driver[row["cust_id"]].add(row["series_id"])
    return series_by_driver


def collect_recommendations(spark, data_dir):
    recommendations = defaultdict(list)
    for driver, rank, series in collect_sorted_tuples(
        audiences.recommend_series(spark, data_dir)
    ):
        recommendations[driver].append(series)
        assert rank == len(set(recommendations[driver]))
    return recommendations


def test_retirement_model_meets_auc_threshold_and_matches_base_rate(spark, large_dir):
    predictions_pdf = predictions.predict_retirement(spark, large_dir).toPandas()
    assert area_under_roc(predictions_pdf.retired, predictions_pdf.probability) >= 0.65
    assert predictions_pdf.probability.mean() == pytest.approx(
        predictions_pdf.retired.mean(), abs=0.03
    )


def test_finish_position_model_beats_midfield_baseline(spark, large_dir):
    predictions_pdf = predictions.predict_finish_position(spark, large_dir).toPandas()
    error = np.linalg.norm(
        predictions_pdf.finish_position - predictions_pdf.predicted_position
    )
    assert error <= 0.87 * np.linalg.norm(
        predictions_pdf.finish_position - (predictions_pdf.field_size - 1) / 2
    )


def test_lapse_model_meets_auc_threshold(spark, large_dir):
    predictions_pdf = predictions.predict_driver_lapse(spark, large_dir).toPandas()
    assert area_under_roc(predictions_pdf.lapsed, predictions_pdf.probability) >= 0.8


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_five_segments_meet_explained_variance_threshold(spark, data_root, scale):
    segments_pdf = audiences.driver_segments(spark, str(data_root / scale)).toPandas()
    features = segments_pdf[["avg_rating", "avg_incidents", "retirement_rate"]].assign(
        n=np.log(segments_pdf.starts)
    )
    features = (features - features.mean()) / features.std()
    residuals = features - features.groupby(segments_pdf.segment).transform("mean")
    assert set(segments_pdf.segment) == set(range(5))
    assert (residuals**2).sum().sum() <= 0.55 * (features**2).sum().sum()


def test_recommendation_hit_rate_is_comparable_to_popularity_baseline(spark, large_dir):
    train_series = get_series_by_driver(large_dir, f"start_time < {CUTOFF}")
    holdout_series = get_series_by_driver(large_dir, f"start_time >= {CUTOFF}")
    driver_counts = Counter(
        series for entered in train_series.values() for series in entered
    )
    ranking = sorted(driver_counts, key=lambda series: (-driver_counts[series], series))
    baseline = {
        d: [s for s in ranking if s not in entered][:5]
        for d, entered in train_series.items()
    }

    def count_hits(recommendations):
        return sum(
            not holdout_series[driver].isdisjoint(series)
            for driver, series in recommendations.items()
        )

    assert (
        count_hits(collect_recommendations(spark, large_dir))
        >= 0.9 * count_hits(baseline)
        > 0
    )


def test_recommends_up_to_five_unseen_series_per_known_driver(spark, rough_dir):
    train_series = get_series_by_driver(rough_dir, f"start_time < {CUTOFF}")
    recommendations = collect_recommendations(spark, rough_dir)
    known_series = set().union(*train_series.values())
    assert recommendations.keys() <= train_series.keys()
    for driver, entered in train_series.items():
        assert set(recommendations[driver]) <= known_series - entered
        assert len(recommendations[driver]) == min(5, len(known_series - entered))


def test_retirement_probabilities_are_valid_for_edge_cases(spark, rough_dir):
    predictions_df = predictions.predict_retirement(spark, rough_dir)
    sql = f"""
        SELECT subsession_id, cust_id, reason_out_id <> 0 AS retired FROM {RACES}
        WHERE start_time >= {CUTOFF} AND reason_out_id IS NOT NULL"""
    valid_df = predictions_df.where("probability BETWEEN 0 AND 1").drop("probability")
    assert_same_rows(valid_df, run_sql(rough_dir, sql))


def test_predicted_positions_are_within_field_size_for_edge_cases(spark, rough_dir):
    predictions_df = predictions.predict_finish_position(spark, rough_dir)
    sql = f"""
        SELECT subsession_id, cust_id, finish_position,
            count(*) OVER (PARTITION BY subsession_id) AS field_size
        FROM {RACES} WHERE start_time >= {CUTOFF} AND finish_position >= 0"""
    valid_df = predictions_df.where("predicted_position BETWEEN 0 AND field_size - 1")
    assert_same_rows(valid_df.drop("predicted_position"), run_sql(rough_dir, sql))


def test_lapse_label_window_includes_cutoff_and_excludes_horizon_end(spark, rough_dir):
    predictions_df = predictions.predict_driver_lapse(spark, rough_dir)
    sql = f"""
        SELECT cust_id, count(*) FILTER (start_time < {CUTOFF}) AS past_sessions,
            NOT bool_or(start_time >= {CUTOFF} AND start_time < {CUTOFF} + INTERVAL 90 DAY) lapsed
        FROM {ATTENDANCE} GROUP BY ALL HAVING past_sessions > 0"""
    valid_df = predictions_df.where("probability BETWEEN 0 AND 1").drop("probability")
    assert_same_rows(valid_df, run_sql(rough_dir, sql))


@pytest.mark.parametrize(
    "predict", [predictions.predict_retirement, predictions.predict_finish_position]
)
def test_predictions_have_no_target_leakage(spark, rough_dir, predict):
    history_df, headers_df = read_inputs(
        spark, rough_dir, "result_history", "session_headers"
    )
    cutoff = F.lit(at("2024-07-01"))
    # Give all held-out races the same start time so none contributes to another's features.
    headers_df = headers_df.withColumn("start_time", F.least("start_time", cutoff))
    held_out_df = headers_df.where(F.col("start_time") == cutoff)
    is_held_out = F.col("subsession_id").isin(
        [n for (n,) in collect_sorted_tuples(held_out_df, "subsession_id")]
    )
    outcome_upper_bounds = {
        "reason_out_id": 32,
        "finish_position": 9,
        "newi_rating": 3000,
        "incidents": 4,
    }
    inverted_outcomes = {
        column: F.when(
            is_held_out & (F.col(column) >= 0), upper_bound - F.col(column)
        ).otherwise(F.col(column))
        for column, upper_bound in outcome_upper_bounds.items()
    }
    original_pdf, inverted_pdf = (
        predict(spark, {"result_history": df, "session_headers": headers_df})
        .drop("retired", "finish_position")
        .toPandas()
        .sort_values(["subsession_id", "cust_id"])
        for df in (history_df, history_df.withColumns(inverted_outcomes))
    )
    assert original_pdf.iloc[:, -1].nunique() > 1
    np.testing.assert_allclose(original_pdf, inverted_pdf, atol=1e-6)


def test_predictions_fall_back_to_defaults_without_training_data(spark, rough_dir):
    retirement_df = predictions.predict_retirement(spark, rough_dir, BEFORE_ANY_RACE)
    assert set(collect_sorted_tuples(retirement_df, "probability")) == {(0.5,)}
    positions_df = predictions.predict_finish_position(
        spark, rough_dir, BEFORE_ANY_RACE
    )
    assert set(
        collect_sorted_tuples(
            positions_df.selectExpr("2 * predicted_position + 1 = field_size")
        )
    ) == {(True,)}


def test_segments_cover_exactly_the_drivers_with_at_least_five_starts(spark, rough_dir):
    segments_df = audiences.driver_segments(spark, rough_dir).where(
        "segment BETWEEN 0 AND 4"
    )
    sql = f"""
        SELECT cust_id, count(*) AS starts, avg(newi_rating) AS avg_rating,
            avg(incidents) AS avg_incidents, avg((reason_out_id <> 0)::INT) AS retirement_rate
        FROM {RACE_RESULTS}
        WHERE incidents IS NOT NULL AND reason_out_id IS NOT NULL AND newi_rating <> -1
        GROUP BY ALL HAVING starts >= 5"""
    assert_same_rows(segments_df.drop("segment"), run_sql(rough_dir, sql))


@pytest.mark.parametrize(
    "query",
    [
        predictions.predict_retirement,
        predictions.predict_finish_position,
        predictions.predict_driver_lapse,
        audiences.driver_segments,
        audiences.recommend_series,
    ],
)
def test_empty_inputs_return_no_rows(spark, empty_dir, query):
    assert query(spark, empty_dir).isEmpty()
