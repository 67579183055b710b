"""DuckDB reference queries used in tests to verify the results of ``deliveries``."""

_ATTEMPTS_CTE = "tried AS (SELECT DISTINCT * FROM delivery_attempts)"

DELIVERY_STATUS_LABELS = f"""
WITH {_ATTEMPTS_CTE}
SELECT attempt_id, alert_id,
    CASE WHEN status_code IS NULL THEN 'transport_failure'
        WHEN status_code = 200 THEN 'sent' ELSE 'http_failure' END AS outcome,
    CASE outcome WHEN 'sent' THEN 'Alerta ' || alert_id || ' enviado'
        WHEN 'http_failure' THEN 'Falha ' || status_code || ' em ' || alert_id
        ELSE 'Falha ao enviar ' || alert_id || ': ' || coalesce(error_text, 'None') END
        AS action_text
FROM tried
"""

LEDGER_LISTING = """
SELECT row_number() OVER (ORDER BY received_at, alert_id, severity, message, security_id)
    AS entry_no, *, count(*) OVER () AS total_entries
FROM notification_ledger
"""

DELIVERY_LEDGER_RECONCILIATION = f"""
WITH {_ATTEMPTS_CTE}, sent AS (
    SELECT alert_id, count(*) AS tries, count(*) FILTER (status_code = 200) AS accepted
    FROM tried GROUP BY ALL
), recorded AS (SELECT alert_id, count(*) AS entries FROM notification_ledger GROUP BY ALL)
SELECT alert_id, coalesce(tries, 0) AS attempts, coalesce(accepted, 0) AS confirmed,
    coalesce(entries, 0) AS ledger_entries,
    CASE WHEN attempts = 0 THEN 'unsolicited'
        WHEN confirmed = 0 AND ledger_entries = 0 THEN 'undelivered'
        WHEN ledger_entries < confirmed THEN 'lost'
        WHEN ledger_entries > confirmed THEN 'surplus' ELSE 'matched' END AS finding
FROM sent FULL JOIN recorded USING (alert_id)
"""

RESEND_FAILED_DELIVERIES = f"""
WITH {_ATTEMPTS_CTE}
SELECT alert_id, severity, message, security_id,
    count(*) OVER (PARTITION BY alert_id) AS failed_attempts,
    CASE WHEN security_id IS NULL THEN 'invalid' ELSE 'sent' END AS outcome
FROM tried
WHERE alert_id NOT IN (SELECT alert_id FROM tried WHERE status_code = 200)
    AND alert_id NOT IN (SELECT alert_id FROM notification_ledger)
QUALIFY row_number() OVER (PARTITION BY alert_id ORDER BY sent_at DESC, attempt_id DESC) = 1
"""

DELIVERY_FAILURE_RUNS = f"""
WITH {_ATTEMPTS_CTE}, marked AS (
    SELECT *, count(*) FILTER (status_code = 200) OVER in_order AS successes,
        lead(sent_at) OVER in_order AS next_sent_at
    FROM tried WINDOW in_order AS (ORDER BY sent_at, attempt_id))
SELECT first(attempt_id ORDER BY sent_at, attempt_id) AS first_attempt_id,
    min(sent_at) AS started_at, max(sent_at) AS ended_at, count(*) AS failed_attempts,
    count(*) FILTER (severity = 'HIGH') AS failed_high,
    last(next_sent_at ORDER BY sent_at, attempt_id) AS recovered_at
FROM marked WHERE status_code IS DISTINCT FROM 200 GROUP BY successes HAVING count(*) >= 3
"""
