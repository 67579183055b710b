"""DuckDB reference SQL for the baseline in ``volume``, used to cross-check it in tests."""

ADAPTIVE_VOLUME_BASELINE = """
WITH counts AS (
    SELECT security_id, time_bucket(INTERVAL 10 SECOND, execution_time) AS window_start,
        count(*) AS execution_count
    FROM trade_executions WHERE security_id IS NOT NULL AND execution_time IS NOT NULL GROUP BY ALL
), histories AS (
    SELECT *, list(execution_count::DOUBLE) OVER (
        PARTITION BY security_id ORDER BY window_start
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS history
    FROM counts)
SELECT security_id, window_start, execution_count,
    list_reduce(history, lambda smoothed, latest: 0.9 * smoothed + 0.1 * latest) AS baseline,
    execution_count / baseline AS surge
FROM histories
"""
