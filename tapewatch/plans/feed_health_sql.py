"""DuckDB reference queries that the tests compare with the results of ``feed_health``."""

from tapewatch.operators.rules_sql import USABLE_QUOTES_CTE

_FEEDS_CTE = """feeds AS (
    SELECT 'market_quotes' AS feed, msg_offset, quote_id AS record_id, security_id,
        bid_price AS low, ask_price AS high, quote_time AS event_time, arrived_at
    FROM market_quotes
    UNION ALL
    SELECT 'trade_executions', msg_offset, execution_id, security_id,
        execution_price, execution_price, execution_time, arrived_at
    FROM trade_executions)"""

FEED_QUALITY_REPORT = f"""
WITH {_FEEDS_CTE}
SELECT feed, arrived_at::DATE AS arrival_date, count(*) AS total_rows,
    count(*) FILTER (record_id IS NULL OR record_id = '') AS missing_id,
    count(*) FILTER (security_id IS NULL OR security_id = '') AS missing_security,
    count(*) FILTER (NOT regexp_full_match(security_id, '[A-Z0-9]*')) AS odd_security,
    count(*) FILTER (event_time IS NULL) AS missing_time,
    count(*) FILTER (event_time > arrived_at) AS future_time,
    count(*) FILTER (low IS NULL OR high IS NULL) AS missing_price,
    count(*) FILTER (low <= 0 OR high <= 0) AS nonpositive_price,
    count(*) FILTER (low > high) AS crossed_quotes
FROM feeds GROUP BY ALL
"""

LATENESS_TOLERANCE_AUDIT = f"""
WITH {_FEEDS_CTE}, timed AS (
    SELECT feed, epoch_us(max(event_time) OVER (PARTITION BY feed ORDER BY msg_offset))
        - epoch_us(event_time) AS lateness
    FROM feeds WHERE event_time IS NOT NULL
), grid AS (
    SELECT feed, unnest([0, 1, 2, 5, 10, 30, 60, 600]) AS tolerance_seconds
    FROM (VALUES ('market_quotes'), ('trade_executions')) names(feed))
SELECT feed, tolerance_seconds, count(lateness) AS timed_rows,
    count(*) FILTER (lateness > tolerance_seconds * 1000000) AS late_rows,
    late_rows / nullif(timed_rows, 0) AS late_share
FROM grid LEFT JOIN timed USING (feed) GROUP BY feed, tolerance_seconds
"""

ID_COLLISION_AUDIT = f"""
WITH {_FEEDS_CTE}
SELECT feed, record_id, count(*) AS messages,
    count(DISTINCT (security_id, low, high, event_time)) AS versions,
    CASE WHEN versions = 1 THEN 'resent' ELSE 'collision' END AS finding,
    min(msg_offset) AS first_offset, max(msg_offset) AS last_offset
FROM feeds WHERE record_id IS NOT NULL GROUP BY feed, record_id HAVING count(*) > 1
"""

FEED_IDLE_PERIODS = f"""
WITH {_FEEDS_CTE}, gaps AS (
    SELECT feed, lag(arrived_at) OVER (PARTITION BY feed, arrived_at::DATE ORDER BY arrived_at)
        AS idle_from, arrived_at AS idle_until
    FROM feeds QUALIFY idle_until > idle_from + INTERVAL 5 SECOND)
SELECT *, date_sub('millisecond', idle_from, idle_until) AS idle_ms, (
    SELECT count(*) FROM feeds
    WHERE feeds.feed <> gaps.feed AND idle_from < arrived_at AND arrived_at < idle_until
    ) AS other_feed_rows
FROM gaps
"""

QUOTE_COVERAGE = f"""
WITH {USABLE_QUOTES_CTE}, kept AS (
    FROM usable QUALIFY msg_offset = max(msg_offset) OVER (PARTITION BY security_id, quote_time)
), lasting AS (
    SELECT *, coalesce(date_sub('millisecond', quote_time, lead(quote_time) OVER (
        PARTITION BY security_id, quote_time::DATE ORDER BY quote_time)), 0) AS duration
    FROM kept)
SELECT security_id, quote_time::DATE AS quote_date, count(*) AS quotes,
    sum(duration)::BIGINT AS span_ms, sum(least(duration, 100))::BIGINT AS fresh_ms,
    max(duration) AS longest_gap_ms,
    sum(duration * (ask_price - bid_price))::DOUBLE / nullif(sum(duration), 0) AS mean_spread
FROM lasting GROUP BY ALL
"""

QUOTE_COUNTS_BATCH = """
SELECT security_id, count(*) AS quote_count, count(*) / sum(count(*)) OVER () AS quote_share
FROM market_quotes GROUP BY security_id
"""
