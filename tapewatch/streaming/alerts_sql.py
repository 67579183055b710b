"""DuckDB reference queries that tests compare with the alert streaming jobs' backlog output."""

from tapewatch.operators.decoding_sql import DECODED_ALERTS
from tapewatch.operators.rules_sql import ALERTS_CTES
from tapewatch.operators.triage_sql import ARRIVAL_CYCLE_EXPR, NOTIFICATIONS_CTES
from tapewatch.plans.readers_sql import READ_NEW_ALERTS
from tapewatch.streaming.feeds_sql import (
    DETECT_ALERTS_STREAM,
    EXECUTION_INGEST_STREAM,
    QUOTE_INGEST_STREAM,
)

ALERT_INGEST_STREAM = f"""
WITH {DECODED_ALERTS}
SELECT * EXCLUDE (arrived_at, reason, payload) FROM decoded_alerts WHERE reason IS NULL
"""

TRIAGE_CYCLES_STREAM = f"""
WITH {DECODED_ALERTS},
    cycled AS (SELECT *, {ARRIVAL_CYCLE_EXPR} FROM decoded_alerts WHERE reason IS NULL),
    {NOTIFICATIONS_CTES}
SELECT cycle_end, alert_id, severity, message, security_id,
    CASE WHEN security_id IS NULL THEN NULL WHEN outage_id IS NULL THEN 200 ELSE answer END
        AS status_code,
    CASE WHEN security_id IS NULL THEN 'invalid' WHEN status_code = 200 THEN 'sent'
        WHEN status_code IS NULL THEN 'transport_failure' ELSE 'http_failure' END AS outcome
FROM notifications LEFT JOIN LATERAL (
    SELECT outage_id, status_code AS answer FROM receiver_outages
    WHERE starts_at <= cycle_end AND cycle_end < ends_at ORDER BY outage_id LIMIT 1) ON true
"""

TRIAGE_ONCE = f"""
WITH {DECODED_ALERTS}, cycled AS (
    SELECT *, (SELECT date_trunc('second', max(arrived_at)) FROM alert_messages) AS cycle_end
    FROM decoded_alerts WHERE reason IS NULL
), {NOTIFICATIONS_CTES}
SELECT alert_id, severity, message, security_id FROM notifications
"""

MARKET_TO_LEDGER = f"""
WITH cycled AS (
    SELECT *, time_bucket(INTERVAL 15 SECOND, event_time) + INTERVAL 15 SECOND AS cycle_end,
        row_number() OVER (ORDER BY event_time, severity, details, security_id) AS msg_offset
    FROM ({DETECT_ALERTS_STREAM}) WHERE event_time IS NOT NULL
), {NOTIFICATIONS_CTES}
SELECT alert_id, severity, message, security_id, cycle_end AS received_at
FROM notifications
WHERE security_id IS NOT NULL
    AND NOT EXISTS (FROM receiver_outages WHERE starts_at <= cycle_end AND cycle_end < ends_at)
"""

TRADE_TO_LEDGER_TRACE = f"""
WITH quotes AS MATERIALIZED ({QUOTE_INGEST_STREAM}),
    executions AS MATERIALIZED ({EXECUTION_INGEST_STREAM}), {ALERTS_CTES}, flagged AS (
    SELECT execution_offset, execution_time, 'PRICE_DEVIATION' AS kind,
        'PDEV-' || execution_id AS id, execution_time AS raised_at
    FROM pairs WHERE deviation > 0.01
    UNION SELECT execution_offset, execution_time, 'NO_RECENT_QUOTE', 'NOQ-' || execution_id,
        execution_time
    FROM pairs WHERE quote_id IS NULL
    UNION SELECT msg_offset, execution_time, fraud_type, event_id, event_time
    FROM executions e JOIN alerts a ON e.security_id IS NOT DISTINCT FROM a.security_id
        AND event_time = time_bucket(INTERVAL 10 SECOND, execution_time) + INTERVAL 10 SECOND
    WHERE fraud_type = 'VOLUME_SPIKE'
), kept AS (
    SELECT *, time_bucket(INTERVAL 15 SECOND, event_time) + INTERVAL 15 SECOND AS cycle_end
    FROM alerts QUALIFY row_number() OVER (
        PARTITION BY cycle_end, event_id ORDER BY event_time, severity, details, security_id) = 1
), sent AS (
    SELECT *, EXISTS (FROM receiver_outages WHERE starts_at <= cycle_end AND cycle_end < ends_at)
        AS is_down
    FROM kept)
SELECT execution_offset, kind AS fraud_type,
    CASE WHEN severity = 'HIGH' THEN 'ALERT-' || coalesce(event_id, 'None')
        ELSE 'DIGEST-' || coalesce(security_id, 'None') || '-' || (epoch_ms(cycle_end) // 1000)
        END AS alert_id,
    CASE WHEN execution_time IS NULL THEN 'untimed' WHEN security_id IS NULL THEN 'rejected'
        WHEN is_down THEN 'lost' ELSE 'recorded' END AS fate,
    CASE WHEN fate = 'recorded' THEN cycle_end END AS received_at,
    date_sub('millisecond', execution_time, received_at) AS delay_ms
FROM flagged LEFT JOIN sent ON id IS NOT DISTINCT FROM event_id
    AND cycle_end = time_bucket(INTERVAL 15 SECOND, raised_at) + INTERVAL 15 SECOND
"""

UNREAD_ALERTS_TO_LEDGER = f"""
WITH unread AS (FROM ({READ_NEW_ALERTS}) JOIN alert_messages USING (msg_offset)), cycled AS (
    SELECT *, (SELECT date_trunc('second', max(arrived_at)) FROM unread) AS cycle_end
    FROM unread WHERE readable
), {NOTIFICATIONS_CTES}, entries AS (
    FROM notification_ledger
    UNION ALL SELECT alert_id, severity, message, security_id, cycle_end
    FROM notifications WHERE security_id IS NOT NULL)
SELECT row_number() OVER (ORDER BY received_at, alert_id, severity, message, security_id)
    AS entry_no, *, count(*) OVER () AS total_entries
FROM entries
"""

NOTIFICATION_INTAKE = """
WITH parsed AS (
    SELECT request_id, CASE WHEN json_valid(body) THEN body::JSON END AS object
    FROM notification_requests
), judged AS (
    SELECT request_id,
        nullif(array_to_string(list_filter(
            ['alert_id', 'severity', 'message', 'security_id'],
            lambda field: json_type(object, '$.' || field) IS DISTINCT FROM 'VARCHAR'), ','), '')
            AS bad_fields,
        CASE WHEN bad_fields IS NULL THEN object ->> '$.alert_id' END AS alert_id
    FROM parsed
), entries AS (
    SELECT alert_id, count(*) AS ledger_entries
    FROM (SELECT alert_id FROM notification_ledger UNION ALL SELECT alert_id FROM judged)
    GROUP BY ALL)
SELECT request_id, CASE WHEN bad_fields IS NULL THEN 'success' ELSE 'rejected' END AS status,
    alert_id, bad_fields IS NULL AS dispatched, bad_fields, ledger_entries
FROM judged LEFT JOIN entries USING (alert_id)
"""

ALERT_CASE_UPSERT = f"""
WITH {DECODED_ALERTS}, every_alert AS (
    SELECT 0 AS source, * FROM fraud_alerts
    UNION ALL BY NAME SELECT 1 AS source, * FROM decoded_alerts)
SELECT event_id, first(security_id ORDER BY source, msg_offset) AS security_id,
    last(severity ORDER BY source, msg_offset) AS last_severity, count(*) AS alerts,
    count(*) FILTER (severity = 'HIGH') > 0 AS ever_high,
    min(arrived_at) AS first_seen, max(arrived_at) AS last_seen
FROM every_alert WHERE event_id IS NOT NULL GROUP BY event_id
"""

ALERT_INCIDENTS_STREAM = """
WITH marked AS (
    SELECT *, event_time > lag(event_time) OVER (PARTITION BY security_id ORDER BY event_time)
        + INTERVAL 60 SECOND AS opens
    FROM fraud_alerts WHERE security_id IS NOT NULL AND event_time IS NOT NULL
), grouped AS (
    SELECT *,
        count(*) FILTER (opens) OVER (PARTITION BY security_id ORDER BY event_time) AS incident
    FROM marked)
SELECT security_id, min(event_time) AS first_time, max(event_time) AS last_time, count(*) AS alerts,
    count(*) FILTER (severity = 'HIGH') AS high_alerts,
    coalesce(string_agg(DISTINCT fraud_type, ', ' ORDER BY fraud_type), '') AS fraud_types
FROM grouped GROUP BY security_id, incident
"""

SPIKE_THEN_DEVIATION_STREAM = """
WITH spikes AS (
    SELECT DISTINCT security_id, event_time AS spike_end
    FROM fraud_alerts WHERE fraud_type = 'VOLUME_SPIKE')
SELECT security_id, spike_end, count(DISTINCT event_id) AS price_alert_ids,
    min(event_time) AS first_price_time, count(*) FILTER (severity = 'HIGH') > 0 AS any_high
FROM spikes JOIN fraud_alerts USING (security_id)
WHERE fraud_type = 'PRICE_DEVIATION' AND event_id IS NOT NULL
    AND event_time BETWEEN spike_end - INTERVAL 10 SECOND AND spike_end + INTERVAL 60 SECOND
GROUP BY ALL
"""

URGENT_COOLDOWN_STREAM = """
WITH RECURSIVE urgent AS (
    SELECT msg_offset, event_id, security_id, arrived_at,
        row_number() OVER (PARTITION BY security_id ORDER BY arrived_at, msg_offset) AS place
    FROM fraud_alerts WHERE severity = 'HIGH' AND security_id IS NOT NULL
), chained AS MATERIALIZED (
    SELECT *, min(place) OVER (
        PARTITION BY security_id ORDER BY arrived_at
        RANGE BETWEEN INTERVAL 60 SECOND FOLLOWING AND UNBOUNDED FOLLOWING) AS next_place
    FROM urgent
), passed AS (
    SELECT *, 0::BIGINT AS held_before FROM chained WHERE place = 1
    UNION ALL
    SELECT chained.*, chained.place - passed.place - 1
    FROM passed JOIN chained
        ON chained.security_id = passed.security_id AND chained.place = passed.next_place)
SELECT msg_offset, event_id, security_id, arrived_at, held_before FROM passed
"""
