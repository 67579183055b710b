"""DuckDB CTEs that implement the rules with a plain range join, used as the reference in tests."""

STORED_MARKET_CTES = (
    "executions AS (FROM trade_executions), quotes AS (FROM market_quotes)"
)

USABLE_QUOTES_CTE = """usable AS (
    FROM market_quotes
    WHERE security_id IS NOT NULL AND quote_time IS NOT NULL
        AND 0 < bid_price AND bid_price <= ask_price)"""

# Requires ``executions`` and ``quotes``. Unmatched executions appear once, with a null quote_offset.
PAIRS_CTE = """pairs AS (
    SELECT e.msg_offset AS execution_offset, execution_id, e.security_id, execution_price,
        execution_time, q.msg_offset AS quote_offset, quote_id, bid_price, ask_price, quote_time,
        (bid_price::DOUBLE + ask_price::DOUBLE) / 2 AS mid,
        CASE WHEN mid <> 0 THEN abs(execution_price::DOUBLE - mid) / mid
            WHEN mid = 0 AND execution_price <> 0 THEN 'infinity'::DOUBLE END AS deviation
    FROM executions e LEFT JOIN quotes q ON e.security_id = q.security_id
        AND quote_time BETWEEN execution_time - INTERVAL 100 MILLISECOND AND execution_time)"""


def alerts(window_seconds: int) -> str:
    """Build the ``pairs`` and ``alerts`` CTEs. Requires ``executions`` and ``quotes``."""
    return f"""{PAIRS_CTE}, alerts AS (
    SELECT 'PDEV-' || execution_id AS event_id, security_id, 'PRICE_DEVIATION' AS fraud_type,
        CASE WHEN deviation > 0.03 THEN 'HIGH' ELSE 'MEDIUM' END AS severity,
        'Execution price ' || execution_price || ' vs quote mid '
            || round(mid::VARCHAR::DECIMAL(38, 20), 2)::DOUBLE AS details,
        execution_time AS event_time
    FROM pairs WHERE deviation > 0.01
    UNION ALL
    SELECT 'NOQ-' || execution_id, security_id, 'NO_RECENT_QUOTE', 'HIGH',
        'Execution without a quote in the previous 100 ms', execution_time
    FROM pairs WHERE quote_id IS NULL
    UNION ALL
    SELECT 'VOL-' || security_id || '-' || strftime(window_end, '%Y-%m-%d %H:%M:%S.%g'),
        security_id, 'VOLUME_SPIKE', 'MEDIUM',
        count(*) || ' executions in a {window_seconds}s window', window_end
    FROM (
        SELECT security_id, INTERVAL {window_seconds} SECOND AS span,
            time_bucket(span, execution_time) + span AS window_end
        FROM executions WHERE execution_time IS NOT NULL)
    GROUP BY security_id, window_end HAVING count(*) > 20)"""


ALERTS_CTES = alerts(window_seconds=10)
