"""DuckDB reference queries that the tests compare against ``verdicts``."""

from tapewatch.operators.rules_sql import PAIRS_CTE, STORED_MARKET_CTES

RULE_PRECISION_REPORT = f"""
WITH {STORED_MARKET_CTES}, {PAIRS_CTE}, latest AS (
    FROM execution_reviews QUALIFY review_id = max(review_id) OVER (PARTITION BY execution_offset)
), bursts AS (
    SELECT msg_offset AS execution_offset, count(execution_time) OVER (
        PARTITION BY security_id, time_bucket(INTERVAL 10 SECOND, execution_time)) > 20 AS spike
    FROM executions
), judged AS (
    SELECT execution_offset, verdict = 'abusive' AS guilty, spike, max(deviation) AS worst,
        count(quote_offset) = 0 AS alone
    FROM latest JOIN pairs USING (execution_offset) JOIN bursts USING (execution_offset)
    WHERE verdict IN ('abusive', 'benign') GROUP BY ALL
), tried AS (
    SELECT rule, guilty,
        CASE rule WHEN 'price' THEN worst > 0.01 WHEN 'price_high' THEN worst > 0.03
            WHEN 'no_quote' THEN alone WHEN 'volume' THEN spike
            ELSE worst > 0.01 OR alone OR spike END AS fires
    FROM (VALUES ('price'), ('price_high'), ('no_quote'), ('volume'), ('any')) rules(rule)
    LEFT JOIN judged ON true)
SELECT rule, count(*) FILTER (fires) AS caught, count(*) FILTER (fires AND guilty) AS abusive,
    abusive / nullif(caught, 0) AS "precision",
    abusive / nullif(count(*) FILTER (guilty), 0) AS recall
FROM tried GROUP BY rule
"""
