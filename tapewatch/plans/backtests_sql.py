"""DuckDB reference queries used in tests to verify the results of ``backtests``."""

from tapewatch.operators.rules_sql import PAIRS_CTE, STORED_MARKET_CTES

PRICE_RULE_BACKTEST = f"""
WITH {STORED_MARKET_CTES}, {PAIRS_CTE.replace("100 MILLISECOND", "500 MILLISECOND")}, judged AS (
    SELECT *, quote_time >= execution_time - to_milliseconds(lookback_ms) AS matches,
        matches AND deviation > threshold_bps / 10000 AS fires
    FROM (VALUES (50), (100), (250), (500)) lookbacks(lookback_ms)
    CROSS JOIN (VALUES (50), (100), (200), (300)) thresholds(threshold_bps)
    LEFT JOIN pairs ON true)
SELECT lookback_ms, threshold_bps, count(*) FILTER (fires) AS price_alerts,
    count(DISTINCT execution_offset) FILTER (fires) AS flagged_executions,
    count(DISTINCT execution_offset) - count(DISTINCT execution_offset) FILTER (matches)
        AS unmatched_executions
FROM judged GROUP BY ALL
"""

VOLUME_RULE_BACKTEST = """
WITH sizes(window_seconds) AS (VALUES (5), (10), (30), (60), (600)), counts AS (
    SELECT window_seconds, security_id, count(*) AS executions
    FROM trade_executions, sizes WHERE execution_time IS NOT NULL
    GROUP BY window_seconds, security_id, time_bucket(to_seconds(window_seconds), execution_time))
SELECT sizes.window_seconds, count_limit, count(executions) AS volume_alerts,
    count(DISTINCT [security_id]) FILTER (executions IS NOT NULL) AS alerted_securities,
    coalesce(sum(executions), 0)::BIGINT AS covered_executions
FROM sizes CROSS JOIN (VALUES (10), (20), (50), (100)) limits(count_limit)
LEFT JOIN counts ON counts.window_seconds = sizes.window_seconds AND executions > count_limit
GROUP BY ALL
"""
