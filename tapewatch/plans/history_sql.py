"""DuckDB reference queries that the tests compare with the results of ``history``."""

from tapewatch.operators.rules_sql import ALERTS_CTES
from tapewatch.plans.detection_sql import DETECT_ALERTS_BATCH

LATE_DATA_ALERT_CORRECTIONS = f"""
WITH final AS ({DETECT_ALERTS_BATCH}), early AS (
    WITH executions AS (
        FROM trade_executions QUALIFY execution_time IS NULL
            OR execution_time >= max(execution_time) OVER (ORDER BY msg_offset) - INTERVAL 5 SECOND
    ), quotes AS (
        FROM market_quotes QUALIFY quote_time IS NULL
            OR quote_time >= max(quote_time) OVER (ORDER BY msg_offset) - INTERVAL 5 SECOND
    ), {ALERTS_CTES} FROM alerts)
SELECT *, 'add' AS correction, count(*) AS copies
FROM (FROM final EXCEPT ALL FROM early) GROUP BY ALL
UNION ALL
SELECT *, 'retract', count(*) FROM (FROM early EXCEPT ALL FROM final) GROUP BY ALL
"""
