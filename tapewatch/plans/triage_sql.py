"""DuckDB reference queries that the tests compare against the ``triage`` results."""

from tapewatch.operators.triage_sql import ARRIVAL_CYCLE_EXPR, NOTIFICATIONS_CTES

_CYCLED_CTE = f"cycled AS (SELECT *, {ARRIVAL_CYCLE_EXPR} FROM fraud_alerts)"

TRIAGE_ALERTS_BATCH = (
    f"WITH {_CYCLED_CTE}, {NOTIFICATIONS_CTES} SELECT * FROM notifications"
)

PAGED_BACKLOG_TRIAGE = f"""
WITH paged AS (
    SELECT *, (row_number() OVER (ORDER BY msg_offset) + 49) // 50 AS page_no,
        date_trunc('second', max(arrived_at) OVER ()) AS last_arrival
    FROM fraud_alerts
), cycled AS (SELECT *, last_arrival + to_seconds(15 * page_no) AS cycle_end FROM paged),
{NOTIFICATIONS_CTES}
SELECT page_no, alert_id, severity, message, security_id
FROM notifications JOIN (SELECT DISTINCT page_no, cycle_end FROM cycled) USING (cycle_end)
"""

ALERT_READ_DELAYS = f"""
WITH queue AS (
    SELECT *, row_number() OVER (ORDER BY arrived_at, msg_offset) - 1 AS place, {ARRIVAL_CYCLE_EXPR}
    FROM fraud_alerts)
SELECT msg_offset,
    max(cycle_end - to_seconds(15 * (place // 50))) OVER (PARTITION BY place % 50 ORDER BY place)
        + to_seconds(15 * (place // 50)) AS read_at,
    date_sub('millisecond', arrived_at, read_at) AS wait_ms
FROM queue
"""

TRIAGE_CYCLE_SUMMARY = f"""
WITH {_CYCLED_CTE}, {NOTIFICATIONS_CTES}, reads AS (
    SELECT cycle_end, count(*) AS alerts_read,
        count(*) - count(DISTINCT [event_id]) AS repeats_dropped
    FROM cycled GROUP BY ALL
), made AS (
    SELECT cycle_end, count(*) FILTER (severity = 'HIGH') AS urgent_notifications,
        count(*) FILTER (severity = 'MEDIUM') AS digests, count(*) AS actions
    FROM notifications GROUP BY ALL)
SELECT * FROM reads JOIN made USING (cycle_end)
"""

ALERT_ROUTING_AUDIT = f"""
WITH {_CYCLED_CTE}, traced AS (
    SELECT *, severity IS NOT DISTINCT FROM 'HIGH' AS high,
        first(msg_offset) OVER same_id AS kept_offset,
        first(severity) OVER same_id AS kept_severity,
        min(cycle_end) OVER (PARTITION BY event_id) AS first_cycle
    FROM cycled WINDOW same_id AS (PARTITION BY cycle_end, event_id ORDER BY msg_offset))
SELECT msg_offset, cycle_end, kept_offset,
    CASE WHEN msg_offset <> kept_offset THEN 'repeat' WHEN high THEN 'urgent' ELSE 'digest' END
        AS route,
    route = 'repeat' AND high AND kept_severity IS DISTINCT FROM 'HIGH' AS hidden_high,
    route <> 'repeat' AND first_cycle < cycle_end AS notified_before
FROM traced
"""
