"""DuckDB reference queries for the market feed jobs; tests compare them with backlog run output."""

from tapewatch.operators.decoding_sql import DECODED_EXECUTIONS, DECODED_QUOTES
from tapewatch.operators.rules_sql import (
    ALERTS_CTES,
    PAIRS_CTE,
    STORED_MARKET_CTES,
    USABLE_QUOTES_CTE,
    alerts,
)

QUOTE_INGEST_STREAM = f"""
WITH {DECODED_QUOTES}
SELECT * EXCLUDE (arrived_at, reason, payload) FROM decoded_quotes WHERE reason IS NULL
"""

EXECUTION_INGEST_STREAM = f"""
WITH {DECODED_EXECUTIONS}
SELECT * EXCLUDE (arrived_at, reason, payload) FROM decoded_executions WHERE reason IS NULL
"""

DETECT_ALERTS_STREAM = f"""
WITH quotes AS MATERIALIZED ({QUOTE_INGEST_STREAM}),
    executions AS MATERIALIZED ({EXECUTION_INGEST_STREAM}), {ALERTS_CTES}
SELECT * FROM alerts
"""

PROMPT_ALERTS_STREAM = f"""
WITH {STORED_MARKET_CTES}, {alerts(window_seconds=600)}
SELECT * FROM alerts
WHERE fraud_type = 'PRICE_DEVIATION'
    OR event_time + INTERVAL 6 SECOND <= (SELECT max(execution_time) FROM executions)
    AND event_time + INTERVAL 6 SECOND <= (SELECT max(quote_time) FROM quotes)
"""

EXECUTION_QUOTE_MATCHES_STREAM = f"""
WITH {STORED_MARKET_CTES}, {PAIRS_CTE}
SELECT execution_offset, quote_offset, execution_id, security_id, execution_price, execution_time,
    quote_id, bid_price, ask_price, quote_time
FROM pairs
"""

QUOTE_WINDOW_COUNTS_STREAM = """
SELECT time_bucket(INTERVAL 10 SECOND, quote_time) AS window_start,
    window_start + INTERVAL 10 SECOND AS window_end, security_id, count(*) AS quote_count
FROM market_quotes WHERE quote_time IS NOT NULL GROUP BY ALL
"""

PRICE_BARS_STREAM = """
SELECT security_id, date_trunc('minute', execution_time) AS bar_start,
    first(execution_price ORDER BY execution_time, msg_offset) AS open_price,
    max(execution_price) AS high_price, min(execution_price) AS low_price,
    last(execution_price ORDER BY execution_time, msg_offset) AS close_price,
    count(*) AS executions, avg(execution_price) AS mean_price
FROM trade_executions
WHERE security_id IS NOT NULL AND execution_time IS NOT NULL AND execution_price > 0 GROUP BY ALL
"""

QUOTE_FLOOD_STREAM = """
WITH quoted AS (
    SELECT security_id, time_bucket(INTERVAL 10 SECOND, quote_time) AS window_start,
        count(*) AS quote_count
    FROM market_quotes WHERE security_id IS NOT NULL AND quote_time IS NOT NULL GROUP BY ALL
), traded AS (
    SELECT security_id, time_bucket(INTERVAL 10 SECOND, execution_time) AS window_start,
        count(*) AS trades
    FROM trade_executions GROUP BY ALL)
SELECT security_id, window_start, quote_count, coalesce(trades, 0) AS execution_count
FROM quoted LEFT JOIN traded USING (security_id, window_start)
WHERE quote_count > 20 AND quote_count > 10 * execution_count
"""

LATE_EXECUTION_COUNTS_STREAM = """
WITH judged AS (
    SELECT time_bucket(INTERVAL 10 SECOND, execution_time) AS window_start,
        window_start + INTERVAL 10 SECOND AS window_end, security_id,
        max(execution_time) OVER (ORDER BY msg_offset) >= window_end + INTERVAL 5 SECOND AS dropped
    FROM trade_executions WHERE execution_time IS NOT NULL)
SELECT window_start, window_end, security_id, count(*) FILTER (NOT dropped) AS counted_rows,
    count(*) FILTER (dropped) AS dropped_rows
FROM judged GROUP BY ALL
"""

EXECUTION_DEDUP_STREAM = """
SELECT DISTINCT execution_id, security_id, execution_price, execution_time
FROM trade_executions WHERE execution_time IS NOT NULL
"""

QUOTE_RUNNING_COUNTS_STREAM = """
SELECT security_id, count(*) AS quote_count FROM market_quotes GROUP BY ALL
"""

LATEST_QUOTE_STREAM = f"""
WITH {USABLE_QUOTES_CTE}
SELECT security_id, msg_offset, quote_id, bid_price, ask_price, quote_time FROM usable
QUALIFY row_number() OVER (PARTITION BY security_id ORDER BY quote_time DESC, msg_offset DESC) = 1
"""

MID_JUMP_STREAM = f"""
WITH {USABLE_QUOTES_CTE},
    mids AS (SELECT *, (bid_price::DOUBLE + ask_price::DOUBLE) / 2 AS mid FROM usable)
SELECT msg_offset AS quote_offset, lag(msg_offset) OVER in_order AS previous_offset, security_id,
    quote_time, lag(mid) OVER in_order AS previous_mid, mid,
    (mid - previous_mid) / previous_mid AS jump
FROM mids
WINDOW in_order AS (PARTITION BY security_id, quote_time::DATE ORDER BY quote_time, msg_offset)
QUALIFY abs(jump) > 0.01
"""
