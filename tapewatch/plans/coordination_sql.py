"""Brute-force DuckDB reference query used in tests to verify the results of ``coordination``."""

CO_SPIKE_GROUPS = """
WITH RECURSIVE spikes AS (
    SELECT *, count(*) OVER (PARTITION BY security_id) AS size FROM (
        SELECT DISTINCT security_id, event_time FROM fraud_alerts
        WHERE fraud_type = 'VOLUME_SPIKE' AND security_id IS NOT NULL AND event_time IS NOT NULL)
), linked AS (
    SELECT a.security_id, b.security_id AS partner
    FROM spikes a JOIN spikes b ON a.event_time = b.event_time AND a.security_id <> b.security_id
    GROUP BY a.security_id, b.security_id, a.size, b.size
    HAVING count(*) >= 3 AND 5 * count(*) >= a.size + b.size - count(*)
), reached AS (
    SELECT security_id, security_id AS member FROM linked
    UNION
    SELECT reached.security_id, partner FROM reached JOIN linked ON member = linked.security_id)
SELECT security_id, links, min(member) AS group_id, count(*) AS group_size
FROM reached
JOIN (SELECT security_id, count(*) AS links FROM linked GROUP BY ALL) USING (security_id)
GROUP BY ALL
"""
