"""Tests that sketches and samples stay within their error bounds."""

import math
from collections import defaultdict

import pytest

from tapewatch.models.deviations import deviation_quantiles_approx
from tapewatch.operators.rules_sql import PAIRS_CTE, STORED_MARKET_CTES
from tapewatch.plans import alert_reports
from tapewatch.sources.tables import load
from tapewatch.streaming.windows import hot_securities_approx
from tests.compare import connect_duckdb


@pytest.fixture(params=["harsh", "large_data"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def query_exact_results(data_dir, sql, num_key_cols):
    with connect_duckdb(data_dir) as connection:
        return {
            row[:num_key_cols]: row[num_key_cols:]
            for row in connection.sql(sql).fetchall()
        }


def assert_near_quantiles(estimates, probabilities, values):
    def value_at_rank(rank):
        return values[min(max(rank, 1), len(values)) - 1]

    assert list(estimates) == sorted(estimates)
    for estimate, probability in zip(estimates, probabilities, strict=True):
        low = (probability - 0.005) * len(values)
        high = (probability + 0.005) * len(values)
        assert (
            value_at_rank(math.floor(low))
            <= estimate
            <= value_at_rank(math.ceil(high) + 1)
        )


def test_deviation_quantiles_are_within_error_bounds(spark, data_dir):
    sql = f"""WITH {STORED_MARKET_CTES}, {PAIRS_CTE} SELECT security_id, list(deviation ORDER BY deviation)
        FROM pairs WHERE mid > 0 AND deviation IS NOT NULL GROUP BY ALL"""
    exact = query_exact_results(data_dir, sql, 1)
    rows = deviation_quantiles_approx(spark, data_dir).collect()
    assert len(rows) == len(exact)
    for row in rows:
        (values,) = exact[row[:1]]
        assert row.pairs == len(values)
        assert_near_quantiles(row[2:], (0.5, 0.95, 0.99), values)


def test_latency_quantiles_are_within_error_bounds(spark, data_dir):
    sql = """SELECT arrived_at::DATE, fraud_type,
        list_sort(list(date_sub('millisecond', event_time, arrived_at)))
        FROM fraud_alerts WHERE event_time IS NOT NULL GROUP BY ALL"""
    exact = query_exact_results(data_dir, sql, 2)
    rows = alert_reports.alert_latency_quantiles_approx(spark, data_dir).collect()
    assert len(rows) == len(exact)
    for row in rows:
        (values,) = exact[row[:2]]
        assert (row.alerts, row.over_10s) == (
            len(values),
            sum(v > 10_000 for v in values),
        )
        assert_near_quantiles(row[4:], (0.5, 0.9, 0.99), values)


def test_distinct_counts_are_within_error_bounds_and_ignore_duplicates(spark, data_dir):
    sql = """WITH hourly AS (SELECT *, date_trunc('hour', arrived_at) AS h FROM fraud_alerts)
        SELECT h, count(*), count(DISTINCT event_id), count(DISTINCT security_id),
            (SELECT count(DISTINCT event_id) FROM hourly past WHERE past.h <= hourly.h)
        FROM hourly GROUP BY h"""
    exact = query_exact_results(data_dir, sql, 1)
    rows = sorted(alert_reports.distinct_alerts_approx(spark, data_dir).collect())
    assert len(rows) == len(exact)
    for row in rows:
        alerts, *distinct_counts = exact[row[:1]]
        assert row.alerts == alerts and row[2:] == pytest.approx(
            distinct_counts, rel=0.05, abs=3
        )

    alerts = load(spark, data_dir, "fraud_alerts")
    with_duplicates = alert_reports.estimate_hourly_distinct_counts(
        alerts.union(alerts).repartition(7)
    )
    assert [row[2:] for row in sorted(with_duplicates.collect())] == [
        row[2:] for row in rows
    ]


def test_hot_securities_finds_heavy_hitters_within_error_bounds(spark, data_dir):
    sql = """SELECT date_trunc('hour', arrived_at) AS h, security_id, count(*),
        sum(count(*)) OVER (PARTITION BY h)
        FROM market_quotes WHERE security_id IS NOT NULL GROUP BY 1, 2"""
    exact = query_exact_results(data_dir, sql, 2)
    estimates = {
        row[:2]: row for row in hot_securities_approx(spark, data_dir).collect()
    }
    assert {
        key for key, (count, total) in exact.items() if count >= 0.02 * total
    } <= set(estimates)
    for key, row in estimates.items():
        count, total = exact[key]
        assert row.hour_quotes == total and count >= 0.01 * total
        assert abs(row.estimated_quotes - count) <= 0.005 * total


def test_stratified_sample_is_uniform_and_deterministic(spark, data_dir):
    sql = """SELECT arrived_at::DATE, fraud_type, severity, list(msg_offset ORDER BY msg_offset)
        FROM (FROM fraud_alerts WHERE event_id IS NOT NULL
            QUALIFY msg_offset = min(msg_offset) OVER (PARTITION BY event_id)) GROUP BY ALL"""
    strata = query_exact_results(data_dir, sql, 3)
    draws = defaultdict(list)
    rows = (
        alert_reports.alert_review_sample(spark, data_dir)
        .orderBy("msg_offset")
        .collect()
    )
    percentile_ranks = []
    for row in rows:
        (offsets,) = strata[row[:3]]
        draws[row[:3]].append(row.draw_no)
        assert row.stratum_size == len(offsets)
        percentile_ranks.append((offsets.index(row.msg_offset) + 0.5) / len(offsets))
    assert draws == {
        key: list(range(1, min(len(o), 25) + 1)) for key, (o,) in strata.items()
    }
    assert 0.4 < sum(percentile_ranks) / len(percentile_ranks) < 0.6

    repartitioned = load(spark, data_dir, "fraud_alerts").repartition(5)
    assert (
        alert_reports.stratified_sample(repartitioned).orderBy("msg_offset").collect()
        == rows
    )
