"""DuckDB reference queries that the tests compare against ``readers``."""

from tapewatch.operators.decoding_sql import DECODED_ALERTS

_POSITIONS_CTE = """positions AS (
    FROM reader_commits QUALIFY commit_id = max(commit_id) OVER (PARTITION BY reader_group))"""

READER_LAG = f"""
WITH {_POSITIONS_CTE}
SELECT reader_group, last_offset, count(msg_offset) AS unread_messages,
    min(arrived_at) AS oldest_unread_at, (count(msg_offset) + 49) // 50 AS pages_needed
FROM positions LEFT JOIN alert_messages ON last_offset IS NULL OR msg_offset > last_offset
GROUP BY ALL
"""

NEXT_ALERT_PAGE = f"""
WITH {_POSITIONS_CTE}
SELECT reader_group,
    (row_number() OVER (PARTITION BY reader_group ORDER BY msg_offset))::INT AS page_place,
    msg_offset, payload
FROM positions JOIN alert_messages ON last_offset IS NULL OR msg_offset > last_offset
QUALIFY page_place <= 50
"""

READ_NEW_ALERTS = f"""
WITH {_POSITIONS_CTE}, {DECODED_ALERTS}
SELECT msg_offset, reason IS NULL AS readable,
    event_id, security_id, fraud_type, severity, details, event_time
FROM decoded_alerts
WHERE NOT EXISTS (FROM positions WHERE reader_group = 'triage' AND msg_offset <= last_offset)
"""

READ_AND_COMMIT_PAGES = f"""
WITH {_POSITIONS_CTE}, {DECODED_ALERTS}, paged AS (
    SELECT *, row_number() OVER (PARTITION BY reader_group ORDER BY msg_offset) AS place,
        least((place + 49) // 50, 3) AS page
    FROM positions JOIN decoded_alerts ON last_offset IS NULL OR msg_offset > last_offset)
SELECT reader_group, msg_offset, page::INT AS read_no,
    max(msg_offset) OVER (PARTITION BY reader_group, page) AS committed_offset,
    reason IS NULL AS readable, event_id, security_id, fraud_type, severity, details, event_time
FROM paged
"""
