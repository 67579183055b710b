"""DuckDB CTEs for alert triage, used as the reference implementation in tests."""

ARRIVAL_CYCLE_EXPR = (
    "time_bucket(INTERVAL 15 SECOND, arrived_at) + INTERVAL 15 SECOND AS cycle_end"
)

# Requires a ``cycled`` CTE: alerts with ``cycle_end`` and ``msg_offset`` columns.
NOTIFICATIONS_CTES = """kept AS (
    FROM cycled QUALIFY row_number() OVER (PARTITION BY cycle_end, event_id ORDER BY msg_offset) = 1
), notifications AS (
    SELECT cycle_end, 'ALERT-' || coalesce(event_id, 'None') AS alert_id, severity,
        coalesce(fraud_type, 'None') || ': ' || coalesce(details, 'None') AS message, security_id
    FROM kept WHERE severity = 'HIGH'
    UNION ALL
    SELECT cycle_end,
        'DIGEST-' || coalesce(security_id, 'None') || '-' || (epoch_ms(cycle_end) // 1000),
        'MEDIUM',
        count(*) || ' eventos ('
            || array_to_string(list_sort(list(DISTINCT coalesce(fraud_type, 'None'))), ', ') || ')',
        security_id
    FROM kept WHERE severity IS DISTINCT FROM 'HIGH' GROUP BY cycle_end, security_id)"""
