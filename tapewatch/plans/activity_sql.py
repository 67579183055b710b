"""DuckDB reference queries used in tests to verify the results of ``activity``."""

from tapewatch.operators.rules_sql import PAIRS_CTE, STORED_MARKET_CTES

_WINDOWED_CTE = """windowed AS (
    SELECT *, time_bucket(INTERVAL 10 SECOND, execution_time) AS window_start,
        count(*) OVER (PARTITION BY security_id, time_bucket(INTERVAL 10 SECOND, execution_time))
            AS window_count
    FROM trade_executions WHERE execution_time IS NOT NULL)"""

SLIDING_VOLUME_SPIKES = f"""
WITH {_WINDOWED_CTE}, bursts AS (
    SELECT DISTINCT security_id, execution_time, window_start, count(*) OVER (
        PARTITION BY security_id ORDER BY epoch_us(execution_time)
        RANGE BETWEEN 9999999 PRECEDING AND CURRENT ROW) AS trailing_count
    FROM windowed WHERE security_id IS NOT NULL QUALIFY trailing_count > 20)
SELECT security_id, execution_time, trailing_count, NOT EXISTS (
    FROM windowed w WHERE w.security_id = b.security_id AND window_count > 20
        AND w.window_start IN (b.window_start, b.window_start - INTERVAL 10 SECOND)
    ) AS missed_by_rule
FROM bursts b
"""

VOLUME_SPIKE_EPISODES = f"""
WITH {_WINDOWED_CTE}, spiking AS (
    SELECT *, epoch_ms(window_start) // 10000
        - dense_rank() OVER (PARTITION BY security_id ORDER BY window_start) AS episode
    FROM windowed WHERE security_id IS NOT NULL AND window_count > 20)
SELECT security_id, min(window_start) AS episode_start,
    max(window_start) + INTERVAL 10 SECOND AS episode_end,
    count(DISTINCT window_start) AS spike_windows, count(*) AS executions,
    max(window_count) AS peak_count,
    first(execution_price ORDER BY execution_time, msg_offset)
        FILTER (execution_price IS NOT NULL) AS first_price,
    last(execution_price ORDER BY execution_time, msg_offset)
        FILTER (execution_price IS NOT NULL) AS last_price
FROM spiking GROUP BY security_id, episode
"""

RESEND_INFLATED_SPIKES = f"""
WITH {_WINDOWED_CTE}
SELECT security_id, window_start + INTERVAL 10 SECOND AS window_end, count(*) AS messages,
    count(DISTINCT (execution_id, execution_price, execution_time)) AS executions
FROM windowed WHERE window_count > 20 GROUP BY ALL HAVING executions <= 20
"""

SECURITY_DAILY_SCORECARD = f"""
WITH {STORED_MARKET_CTES}, {PAIRS_CTE}, {_WINDOWED_CTE}, judged AS (
    SELECT execution_offset, coalesce(bool_or(deviation > 0.01), false) AS flagged,
        coalesce(bool_or(deviation > 0.03), false) AS high, count(quote_offset) = 0 AS alone
    FROM pairs GROUP BY ALL)
SELECT execution_time::DATE AS trade_date, security_id, count(*) AS executions,
    count(*) FILTER (flagged) AS price_flagged, count(*) FILTER (high) AS price_high,
    count(*) FILTER (alone) AS unquoted, count(*) FILTER (window_count > 20) AS in_spike,
    count(*) FILTER (window_count > 20 AND (flagged OR alone)) AS multi_rule,
    count(*) FILTER (window_count > 20 OR flagged OR alone) / count(*) AS flagged_share
FROM windowed JOIN judged ON msg_offset = execution_offset GROUP BY ALL
"""
