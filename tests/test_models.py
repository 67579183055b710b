"""Test the models against reference implementations and on held-out data."""

import random
import statistics
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tapewatch.models import abuse, deviations, market, peer_groups, volume
from tapewatch.operators.rules_sql import (
    PAIRS_CTE,
    STORED_MARKET_CTES,
    USABLE_QUOTES_CTE,
)
from tapewatch.sources.tables import load, load_market
from tests.compare import assert_matches_sql, assert_same_rows, connect_duckdb
from tests.rows import execution, make_dataframe, quote


def reference_clip(values_by_security: dict[str, list[float]]) -> list[tuple]:
    def compute_threshold(values):
        return statistics.fmean(values) + 3 * statistics.pstdev(values)

    rows = []
    for security, values in values_by_security.items():
        inliers, iterations = values, 0
        while iterations < 20 and max(inliers) > (
            threshold := compute_threshold(inliers) + 1e-12
        ):
            inliers, iterations = [
                value for value in inliers if value <= threshold
            ], iterations + 1
        rows.append(
            (
                security,
                len(values),
                len(inliers),
                iterations,
                compute_threshold(inliers),
            )
        )
    return rows


def test_sigma_clipping_matches_reference(spark):
    rng = random.Random(5)
    samples = {
        "alone": [0.3],
        "constant": [0.1] * 30,
        "heavy tail": [round(rng.paretovariate(1.5), 1) / 1000 for _ in range(400)],
        "never settles": [0.0] * 50 + [10.0**power for power in range(25)],
    }
    rows = [
        (name, *item)
        for name, values in samples.items()
        for item in Counter(values).items()
    ]
    df = spark.createDataFrame(
        rows, "security_id string, deviation double, weight long"
    )
    actual = deviations.compute_clipped_thresholds(df)
    assert_same_rows(actual.collect(), reference_clip(samples))


def test_sigma_clipping_retains_value_equal_to_threshold(spark):
    # One value among nine equal ones lies exactly three standard deviations above the mean.
    boundary_values = [3012047.19, *(1.37**power for power in range(80))]
    rows = [
        (str(value), *item)
        for value in boundary_values
        for item in [(0.0002, 9), (value, 1)]
    ]
    df = spark.createDataFrame(
        rows, "security_id string, deviation double, weight long"
    )
    actual = deviations.compute_clipped_thresholds(df).collect()
    assert_same_rows(
        actual, [(str(value), 10, 10, 0, value) for value in boundary_values]
    )


def test_sigma_clipping_matches_reference_on_market_pairs(spark, harsh):
    sql = f"""WITH {STORED_MARKET_CTES}, {PAIRS_CTE} SELECT security_id, list(deviation)
        FROM pairs WHERE mid > 0 AND deviation IS NOT NULL GROUP BY ALL"""
    with connect_duckdb(harsh) as connection:
        expected = reference_clip(dict(connection.sql(sql).fetchall()))
    assert_same_rows(
        deviations.clipped_deviation_thresholds(spark, harsh).collect(), expected
    )


def test_classifier_meets_minimum_auc_on_held_out_data(spark, large_data, tmp_path):
    reviews = load(spark, large_data, "execution_reviews")
    scored, metrics = abuse.train_and_score(
        *load_market(spark, large_data), reviews, str(tmp_path)
    )
    held_out = scored.filter("held_out AND label IS NOT NULL").collect()
    abusive, benign = (
        np.array([row.score for row in held_out if row.label == n]) for n in (1, 0)
    )
    auc = np.mean(np.sign(abusive[:, None] - benign) + 1) / 2
    assert metrics == (len(abusive), len(benign), pytest.approx(auc)) and auc >= 0.76


def test_classifier_scores_every_row_without_label_leakage(spark, harsh, tmp_path):
    scored = abuse.abusive_execution_classifier(spark, harsh)
    sql = """SELECT msg_offset AS execution_offset,
            arrived_at::DATE = max(arrived_at::DATE) OVER () AS held_out,
            (SELECT CASE verdict WHEN 'abusive' THEN 1 WHEN 'benign' THEN 0 END
                FROM execution_reviews r WHERE r.execution_offset = msg_offset
                ORDER BY review_id DESC LIMIT 1) AS label
        FROM trade_executions"""
    assert_matches_sql(scored.drop("score"), sql, harsh)
    scores = dict(scored.select("execution_offset", "score").collect())
    assert all(0 <= score <= 1 for score in scores.values())

    held_out_offsets = [
        row.execution_offset for row in scored.filter("held_out").collect()
    ]
    is_held_out = F.col("execution_offset").isin(held_out_offsets)
    verdict = F.when(is_held_out, "abusive").otherwise(F.col("verdict"))
    relabeled = load(spark, harsh, "execution_reviews").withColumn("verdict", verdict)
    rescored, metrics = abuse.train_and_score(
        *load_market(spark, harsh), relabeled, str(tmp_path)
    )
    assert dict(rescored.select("execution_offset", "score").collect()) == scores
    assert metrics.auc is None


def test_security_features_match_sql(spark, harsh):
    sql = f"""WITH {USABLE_QUOTES_CTE} SELECT security_id, ln(count(*)) AS log_quotes,
            (SELECT count(*) FROM trade_executions e WHERE e.security_id = usable.security_id)
                / count(*) AS trade_ratio,
            quantile_disc((ask_price::DOUBLE - bid_price::DOUBLE)
                / ((bid_price::DOUBLE + ask_price::DOUBLE) / 2), 0.5) AS median_spread
        FROM usable GROUP BY security_id HAVING count(*) >= 20"""
    assert_matches_sql(
        peer_groups.build_security_features(*load_market(spark, harsh)), sql, harsh
    )


def test_peer_clusters_are_compact_converged_and_deterministic(spark, large_data):
    clustered = peer_groups.security_behaviour_clusters(spark, large_data)
    rows = sorted(clustered.collect())
    points = np.array([row[1:4] for row in rows])
    labels = np.array([row.cluster_no for row in rows])
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    assert set(labels) == {0, 1, 2, 3}
    centroids = np.array([points[labels == n].mean(axis=0) for n in range(4)])
    distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert np.mean(distances.argmin(axis=1) == labels) >= 0.98
    assert ((points - centroids[labels]) ** 2).sum() <= 0.6 * (points**2).sum()
    reclustered = peer_groups.with_clusters(clustered.drop("cluster_no").repartition(5))
    assert sorted(reclustered.collect()) == rows


def test_four_distinct_feature_vectors_form_four_clusters(spark):
    log_quotes = [1.0] * 30 + [1.001, 1.002, 900.0]
    rows = [(str(n), value, 0.5, 0.01) for n, value in enumerate(log_quotes)]
    features = spark.createDataFrame(rows, ["security_id", *peer_groups.PEER_FEATURES])
    assert {
        row.cluster_no for row in peer_groups.with_clusters(features).collect()
    } == {0, 1, 2, 3}


def test_forecast_outperforms_previous_day_baseline(spark, large_data):
    sql = """SELECT security_id, time_bucket(INTERVAL 10 MINUTE, arrived_at) + INTERVAL 1 DAY,
        count(*) FROM trade_executions GROUP BY ALL"""
    with connect_duckdb(large_data) as connection:
        baseline = defaultdict(
            int, {row[:2]: row[2] for row in connection.sql(sql).fetchall()}
        )
    rows = volume.execution_volume_forecast(spark, large_data).collect()
    squared_error = sum((row.forecast - row.actual_count) ** 2 for row in rows)
    assert squared_error <= 0.8 * sum(
        (baseline[row[:2]] - row.actual_count) ** 2 for row in rows
    )


def test_forecast_covers_all_time_slots_using_only_historical_data(spark, harsh):
    sql = """WITH slotted AS (
            SELECT security_id, time_bucket(INTERVAL 10 MINUTE, arrived_at) AS slot_start,
                max(arrived_at::DATE) OVER () AS target
            FROM trade_executions WHERE security_id IS NOT NULL
        ), past AS (FROM slotted WHERE slot_start < target)
        SELECT security_id, slot_start, count(target) AS actual_count
        FROM (SELECT DISTINCT security_id FROM past)
        CROSS JOIN (SELECT DISTINCT target + slot_start::TIME AS slot_start FROM past)
        LEFT JOIN slotted USING (security_id, slot_start) GROUP BY ALL"""
    forecast = volume.execution_volume_forecast(spark, harsh)
    assert_matches_sql(forecast.drop("forecast"), sql, harsh)

    executions = load(spark, harsh, "trade_executions")
    with_duplicates = executions.union(
        executions.filter("arrived_at >= TIMESTAMP_NTZ '2025-03-09'")
    )
    recomputed = volume.forecast_latest_day(with_duplicates).drop("actual_count")
    assert sorted(recomputed.collect()) == sorted(
        forecast.drop("actual_count").collect()
    )


def test_anomaly_score_is_squared_mahalanobis_distance(spark, harsh):
    sql = """SELECT security_id, date_trunc('minute', moment) AS minute_start,
            count(*) FILTER (quoted) AS quote_count,
            count(*) FILTER (NOT quoted) AS execution_count,
            coalesce(ln(max(price) FILTER (price > 0) / min(price) FILTER (price > 0)), 0)
                AS log_range
        FROM (SELECT security_id, quote_time AS moment, true AS quoted, NULL AS price
            FROM market_quotes UNION ALL
            SELECT security_id, execution_time, false, execution_price FROM trade_executions)
        WHERE security_id IS NOT NULL AND moment IS NOT NULL GROUP BY ALL"""
    scored = market.unusual_activity_scores(spark, harsh)
    assert_matches_sql(scored.drop("score"), sql, harsh)
    rows = scored.collect()
    points = np.array([(np.log1p(row[2]), np.log1p(row[3]), row[4]) for row in rows])
    centred = points - points.mean(axis=0)
    expected = (centred @ np.linalg.inv(np.cov(points.T, bias=True)) * centred).sum(
        axis=1
    )
    assert [row.score for row in rows] == pytest.approx(expected, rel=1e-9)


@pytest.mark.parametrize(
    "prices", [["1"], ["1", "1.50", "7"]], ids=["constant", "collinear"]
)
def test_singular_covariance_yields_null_scores(spark, prices):
    events = [(minute * 60_000, n) for minute in range(6) for n in range(minute + 1)]
    executions = [execution("A", ms, prices[n % len(prices)]) for ms, n in events]
    activity = market.compute_minute_activity(
        make_dataframe(spark, "trade_executions", executions),
        make_dataframe(spark, "market_quotes", [quote("A", ms) for ms, _ in events]),
    )
    assert [row.score for row in market.with_anomaly_score(activity).collect()] == [
        None
    ] * 6
