"""DuckDB reference queries used in tests to verify the exact results of ``alert_reports``."""

ALERT_TOTALS_REPORT = """
SELECT CASE grouping(alert_date, fraud_type, severity)
        WHEN 0 THEN 'severity' WHEN 1 THEN 'type' WHEN 3 THEN 'date' ELSE 'total' END AS grain,
    alert_date, fraud_type, severity, count(*) AS alerts,
    count(DISTINCT event_id) AS distinct_ids, count(DISTINCT security_id) AS securities
FROM (SELECT *, event_time::DATE AS alert_date FROM fraud_alerts)
GROUP BY ROLLUP (alert_date, fraud_type, severity) HAVING count(*) > 0
"""

DAILY_WATCHLIST = """
WITH counts AS (
    SELECT event_time::DATE AS alert_date, security_id,
        count(DISTINCT event_id) FILTER (severity = 'HIGH') AS high_ids,
        count(DISTINCT event_id) AS alert_ids
    FROM fraud_alerts
    WHERE event_id IS NOT NULL AND security_id IS NOT NULL AND event_time IS NOT NULL GROUP BY ALL)
SELECT alert_date, (row_number() OVER (
        PARTITION BY alert_date ORDER BY high_ids DESC, alert_ids DESC, security_id))::INT
        AS list_place,
    security_id, high_ids, alert_ids
FROM counts QUALIFY list_place <= 10
"""

NO_QUOTE_ALERT_STORMS = """
WITH counts AS (
    SELECT time_bucket(INTERVAL 10 SECOND, event_time) AS window_start, count(*) AS alerts,
        count(DISTINCT security_id) AS securities
    FROM fraud_alerts
    WHERE fraud_type = 'NO_RECENT_QUOTE' AND security_id IS NOT NULL AND event_time IS NOT NULL
    GROUP BY ALL)
SELECT *, quantile_disc(securities, 0.5) OVER (PARTITION BY window_start::DATE) AS usual_securities
FROM counts QUALIFY securities >= 3 * usual_securities
"""
