"""DuckDB CTEs for message decoding, used as the reference implementation in tests."""


def _parse_payload_sql(table: str) -> str:
    return f"""(
        SELECT *, CASE WHEN json_valid(payload) THEN
            CASE WHEN json_type(payload) = 'OBJECT' THEN payload::JSON END END AS object
        FROM {table})"""


def _text(field: str) -> str:
    """Build the SQL that extracts a field as text.

    DuckDB reserializes arrays and objects, so flat ones are extracted verbatim from the payload.
    """
    flat_pattern = rf'"{field}"\s*:\s*(\{{[^{{}}]*\}}|\[[^\[\]]*\])'
    return f"""CASE WHEN json_type(object, '$.{field}') IN ('OBJECT', 'ARRAY')
        THEN regexp_extract(payload, '{flat_pattern}', 1) ELSE (object ->> '$.{field}') END"""


def _price_sql(field: str) -> str:
    return f"try_cast({_text(field)} AS DECIMAL(10, 2))"


def _time(field: str) -> str:
    return rf"""CASE
        WHEN regexp_full_match({_text(field)}, '\d{{4}}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?')
        THEN try_cast(left({_text(field)}, 23) AS TIMESTAMP) END"""


def _reject_reason_sql(price_fields: list[str], time_fields: list[str]) -> str:
    checks = [(name, _price_sql(name), "bad_price") for name in price_fields]
    checks += [(name, _time(name), "bad_time") for name in time_fields]
    when_clauses = " ".join(
        f"WHEN {_text(name)} IS NOT NULL AND {value} IS NULL THEN '{error_code}'"
        for name, value, error_code in checks
    )
    return f"""CASE WHEN coalesce(payload, '') = '' THEN 'empty'
        WHEN object IS NULL THEN 'not_object' {when_clauses} END"""


DECODED_QUOTES = f"""decoded_quotes AS (
    SELECT msg_offset, {_text("quote_id")} AS quote_id, {_text("security_id")} AS security_id,
        {_price_sql("bid_price")} AS bid_price, {_price_sql("ask_price")} AS ask_price,
        {_time("quote_time")} AS quote_time, arrived_at,
        {_reject_reason_sql(["bid_price", "ask_price"], ["quote_time"])} AS reason, payload
    FROM {_parse_payload_sql("quote_messages")})"""

DECODED_EXECUTIONS = f"""decoded_executions AS (
    SELECT msg_offset, {_text("execution_id")} AS execution_id,
        {_text("security_id")} AS security_id, {_price_sql("execution_price")} AS execution_price,
        {_time("execution_time")} AS execution_time, arrived_at,
        {_reject_reason_sql(["execution_price"], ["execution_time"])} AS reason, payload
    FROM {_parse_payload_sql("execution_messages")})"""

DECODED_ALERTS = f"""decoded_alerts AS (
    SELECT msg_offset, {_text("event_id")} AS event_id, {_text("security_id")} AS security_id,
        {_text("fraud_type")} AS fraud_type, {_text("severity")} AS severity,
        {_text("details")} AS details, {_time("event_time")} AS event_time, arrived_at,
        {_reject_reason_sql([], [])} AS reason, payload
    FROM {_parse_payload_sql("alert_messages")})"""
