"""DuckDB reference SQL for the regression in ``market``, used to cross-check it in tests."""

from tapewatch.operators.rules_sql import USABLE_QUOTES_CTE

MARKET_SENSITIVITY_MODEL = f"""
WITH {USABLE_QUOTES_CTE}, closes AS (
    SELECT security_id, date_trunc('minute', quote_time) AS minute_start,
        last((bid_price + ask_price)::DOUBLE / 2 ORDER BY quote_time, msg_offset) AS price
    FROM usable GROUP BY ALL
), moves AS (
    SELECT now.security_id, now.minute_start, ln(now.price / earlier.price) AS own
    FROM closes now JOIN closes earlier ON now.security_id = earlier.security_id
        AND now.minute_start = earlier.minute_start + INTERVAL 1 MINUTE
    WHERE abs(own) <= 0.1
), paired AS (SELECT *, avg(own) OVER (PARTITION BY minute_start) AS market FROM moves),
fits AS (
    SELECT security_id, count(*) AS minutes_used, regr_slope(own, market) AS beta,
        regr_intercept(own, market) AS intercept
    FROM paired GROUP BY ALL HAVING count(*) >= 10 AND min(market) < max(market))
SELECT security_id, minutes_used, beta,
    sqrt(sum(pow(own - intercept - beta * market, 2)) / (minutes_used - 2)) AS residual_sd
FROM fits JOIN paired USING (security_id) GROUP BY security_id, minutes_used, beta
"""
