"""DuckDB reference queries that the tests compare with the results of ``investigation``."""

from string import ascii_lowercase, ascii_uppercase

from tapewatch.operators.rules_sql import (
    PAIRS_CTE,
    STORED_MARKET_CTES,
    USABLE_QUOTES_CTE,
)

_PREVAILING_QUOTES_CTES = f"""{USABLE_QUOTES_CTE}, standing AS (
    FROM usable QUALIFY msg_offset = max(msg_offset) OVER (PARTITION BY security_id, quote_time))"""

PREVAILING_QUOTE_MATCH = f"""
WITH {_PREVAILING_QUOTES_CTES}
SELECT e.msg_offset AS execution_offset, q.msg_offset AS quote_offset, bid_price, ask_price,
    date_sub('millisecond', quote_time, execution_time) AS quote_age_ms,
    CASE WHEN execution_price > ask_price THEN 'above_ask'
        WHEN execution_price < bid_price THEN 'below_bid'
        WHEN execution_price IS NOT NULL AND bid_price IS NOT NULL THEN 'inside' END AS placement
FROM trade_executions e
ASOF LEFT JOIN standing q ON e.security_id = q.security_id AND execution_time >= quote_time
"""

SUPERSEDED_QUOTE_ALERTS = f"""
WITH {STORED_MARKET_CTES}, {PAIRS_CTE}
SELECT execution_offset, security_id, count(*) AS matching_quotes,
    count(*) FILTER (deviation > 0.01) AS deviating_quotes,
    last(quote_offset ORDER BY quote_time, quote_offset) AS newest_quote_offset,
    last(coalesce(deviation <= 0.01, false) ORDER BY quote_time, quote_offset) AS superseded
FROM pairs GROUP BY ALL HAVING deviating_quotes > 0
"""

_UPPERCASE_TRANSLATE_ARGS = f"'{ascii_lowercase}', '{ascii_uppercase}'"

NO_QUOTE_CAUSES = f"""
WITH {STORED_MARKET_CTES}, {PAIRS_CTE}, timed AS (
    SELECT security_id, translate(trim(security_id, ' '), {_UPPERCASE_TRANSLATE_ARGS}) AS spelling, quote_time
    FROM quotes WHERE security_id IS NOT NULL AND quote_time IS NOT NULL
), unmatched AS (
    SELECT execution_offset, security_id, execution_time,
        translate(trim(security_id, ' '), {_UPPERCASE_TRANSLATE_ARGS}) AS spelling
    FROM pairs WHERE quote_offset IS NULL
), measured AS (
    SELECT e.*, date_sub('millisecond', earlier.quote_time, execution_time) AS ms_since_quote,
        date_sub('millisecond', execution_time, later.quote_time) AS ms_until_quote
    FROM unmatched e
    ASOF LEFT JOIN timed earlier
        ON e.security_id = earlier.security_id AND execution_time > earlier.quote_time
    ASOF LEFT JOIN timed later
        ON e.security_id = later.security_id AND execution_time < later.quote_time)
SELECT execution_offset, security_id, ms_since_quote, ms_until_quote,
    CASE WHEN security_id IS NULL OR execution_time IS NULL THEN 'missing_field'
        WHEN EXISTS (
            FROM timed WHERE timed.spelling = measured.spelling
                AND quote_time BETWEEN execution_time - INTERVAL 100 MILLISECOND AND execution_time
        ) THEN 'spelling'
        WHEN ms_until_quote <= 100 THEN 'quote_just_after'
        WHEN ms_since_quote IS NOT NULL THEN 'stale_quote'
        ELSE 'no_earlier_quote' END AS cause
FROM measured
"""

ALERT_EVIDENCE_BUNDLES = f"""
WITH {STORED_MARKET_CTES}, {PAIRS_CTE}, flagged AS (
    SELECT DISTINCT execution_offset, security_id, execution_price, execution_time
    FROM pairs WHERE deviation > 0.03)
SELECT execution_offset,
    (CASE WHEN quote_time > execution_time
        THEN row_number() OVER (side ORDER BY quote_time, msg_offset)
        ELSE -row_number() OVER (side ORDER BY quote_time DESC, msg_offset DESC) END)::INT
        AS quote_place,
    msg_offset AS quote_offset,
    date_sub('millisecond', execution_time, quote_time) AS ms_from_execution,
    execution_price, bid_price, ask_price
FROM flagged JOIN quotes USING (security_id)
WHERE quote_time BETWEEN execution_time - INTERVAL 10 SECOND AND execution_time + INTERVAL 10 SECOND
WINDOW side AS (PARTITION BY execution_offset, quote_time > execution_time)
QUALIFY abs(quote_place) <= 5
"""

FLAGGED_EXECUTION_MARKOUTS = f"""
WITH {STORED_MARKET_CTES}, {PAIRS_CTE}, {_PREVAILING_QUOTES_CTES}, probes AS (
    SELECT DISTINCT execution_offset, horizon_seconds, security_id, execution_price,
        execution_time + to_seconds(horizon_seconds) AS later
    FROM pairs, (VALUES (1), (10), (60)) horizons(horizon_seconds) WHERE deviation > 0.01)
SELECT execution_offset, horizon_seconds, p.security_id,
    ((bid_price + ask_price) * 0.5)::DECIMAL(12, 3) AS later_mid,
    (later_mid - execution_price)::DECIMAL(12, 3) AS markout
FROM probes p ASOF LEFT JOIN standing q ON p.security_id = q.security_id AND later >= quote_time
"""
