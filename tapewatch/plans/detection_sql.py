"""DuckDB reference queries that the tests compare with the results of ``detection``."""

from tapewatch.operators.rules_sql import ALERTS_CTES, PAIRS_CTE, STORED_MARKET_CTES
from tapewatch.streaming.feeds_sql import DETECT_ALERTS_STREAM

DETECT_ALERTS_BATCH = f"WITH {STORED_MARKET_CTES}, {ALERTS_CTES} SELECT * FROM alerts"
PRICE_DEVIATION_ALERTS = f"{DETECT_ALERTS_BATCH} WHERE fraud_type = 'PRICE_DEVIATION'"
NO_RECENT_QUOTE_ALERTS = f"{DETECT_ALERTS_BATCH} WHERE fraud_type = 'NO_RECENT_QUOTE'"
VOLUME_SPIKE_ALERTS = f"{DETECT_ALERTS_BATCH} WHERE fraud_type = 'VOLUME_SPIKE'"

EXECUTION_QUOTE_PAIRS = f"""
WITH {STORED_MARKET_CTES}, {PAIRS_CTE}
SELECT execution_offset, quote_offset, security_id,
    date_sub('millisecond', quote_time, execution_time) AS quote_age_ms, mid,
    CASE WHEN mid <> 0 THEN deviation END AS deviation
FROM pairs WHERE quote_offset IS NOT NULL
"""

ALERT_HISTORY_MERGE = f"""
SELECT * EXCLUDE (is_stored), count(*) FILTER (is_stored) AS stored_copies,
    greatest(count(*) FILTER (is_stored), count(*) FILTER (NOT is_stored)) AS copies
FROM (
    SELECT *, true AS is_stored FROM ({DETECT_ALERTS_BATCH})
    UNION ALL SELECT *, false FROM ({DETECT_ALERTS_STREAM}))
GROUP BY ALL
"""
