"""DuckDB reference queries used in tests to verify the results of ``archive``."""

from tapewatch.operators.decoding_sql import DECODED_EXECUTIONS

_LATEST_TRADE_FILTER = """execution_id IS NOT NULL AND security_id IS NOT NULL AND execution_time IS NOT NULL
    QUALIFY msg_offset
        = max(msg_offset) OVER (PARTITION BY execution_id, security_id, execution_time)"""

EXECUTION_ARCHIVE_MERGE = f"""
WITH {DECODED_EXECUTIONS},
    stored AS (FROM trade_executions WHERE {_LATEST_TRADE_FILTER}),
    sent AS (FROM decoded_executions WHERE reason IS NULL AND {_LATEST_TRADE_FILTER})
SELECT execution_id, security_id, execution_time,
    CASE WHEN sent.msg_offset IS NULL THEN stored.execution_price
        ELSE sent.execution_price END AS execution_price,
    CASE WHEN stored.msg_offset IS NULL THEN 'inserted'
        WHEN sent.msg_offset IS NOT NULL
            AND sent.execution_price IS DISTINCT FROM stored.execution_price THEN 'updated'
        ELSE 'unchanged' END AS merge_result
FROM stored FULL JOIN sent USING (execution_id, security_id, execution_time)
"""
