"""DuckDB reference queries that the tests compare with the results of ``messages``."""

from tapewatch.operators.decoding_sql import (
    DECODED_ALERTS,
    DECODED_EXECUTIONS,
    DECODED_QUOTES,
)

REJECTED_MESSAGES = f"""
WITH {DECODED_QUOTES}, {DECODED_EXECUTIONS}, {DECODED_ALERTS}
SELECT * FROM (
    SELECT 'quote_messages' AS log_name, msg_offset, reason, payload FROM decoded_quotes
    UNION ALL SELECT 'execution_messages', msg_offset, reason, payload FROM decoded_executions
    UNION ALL SELECT 'alert_messages', msg_offset, reason, payload FROM decoded_alerts)
WHERE reason IS NOT NULL
"""
