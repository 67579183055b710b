"""Simple DuckDB SQL reference implementations of the exact parts of the corpus queries."""

from string import ascii_lowercase, ascii_uppercase


def _lower_sql(expr: str) -> str:
    return f"translate({expr}, '{ascii_uppercase}', '{ascii_lowercase}')"


def _words_sql(pattern: str) -> str:
    return f"""regexp_extract_all({_lower_sql("coalesce(text, '')")}, '{pattern}')"""


NEAR_DUPLICATE_CLASSES = f"""
    WITH RECURSIVE words AS (SELECT doc_id, {_words_sql(r"[^\x20\x09-\x0D]+")} AS w FROM documents),
    starts AS (
        SELECT doc_id, w, unnest(range(1, greatest(len(w) - 3, 2))) AS i
        FROM words WHERE len(w) > 0),
    shingles AS (SELECT DISTINCT doc_id, array_to_string(w[i:i + 4], ' ') AS shingle FROM starts),
    sizes AS (
        SELECT doc_id, count(shingle) AS n FROM documents LEFT JOIN shingles USING (doc_id)
        GROUP BY doc_id),
    common AS (
        SELECT x.doc_id AS a, y.doc_id AS b, count(*) AS shared
        FROM shingles x JOIN shingles y USING (shingle) GROUP BY ALL),
    links AS (
        SELECT a, b FROM common JOIN sizes x ON x.doc_id = a JOIN sizes y ON y.doc_id = b
        WHERE a <> b AND 100 * shared >= 75 * (x.n + y.n - shared)),
    reach AS (
        SELECT doc_id, doc_id AS other FROM documents
        UNION SELECT doc_id, b FROM reach JOIN links ON a = other)
    SELECT doc_id, n AS n_shingles, min(other) AS component_id, count(*) AS class_size,
        (SELECT count(*) FROM links WHERE a = doc_id) AS n_links
    FROM sizes JOIN reach USING (doc_id) GROUP BY doc_id, n"""

_PLAIN_WORDS = _words_sql(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")

BENCHMARK_CONTAMINATION = f"""
    WITH items AS (SELECT item_id, {_PLAIN_WORDS} AS w, least(len(w), 10) AS n FROM benchmark),
    docs AS (SELECT doc_id, {_PLAIN_WORDS} AS w FROM documents),
    item_windows AS (
        SELECT item_id, array_to_string(w[i:i + n - 1], ' ') AS words
        FROM (SELECT *, unnest(range(1, len(w) - n + 2)) AS i FROM items WHERE n > 0)),
    doc_windows AS (
        SELECT doc_id, i, n, array_to_string(w[i:i + n - 1], ' ') AS words
        FROM (
            SELECT *, unnest(range(1, len(w) - n + 2)) AS i
            FROM docs, (SELECT DISTINCT n FROM items WHERE n > 0))),
    hits AS (
        SELECT doc_id, item_id::VARCHAR AS item, unnest(range(i, i + n)) AS place
        FROM doc_windows JOIN item_windows USING (words))
    SELECT doc_id, any_value(len(w)) AS n_words, count(DISTINCT place) AS n_hit,
        count(DISTINCT item) AS n_items,
        sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256,
        count(place) > 0 AS contaminated
    FROM docs LEFT JOIN hits USING (doc_id) GROUP BY doc_id"""

URL_RULE_MATCHES = f"""
    WITH rules(rule_host, rule_path) AS (
        VALUES ('com', '/'), ('example.com', '/en/'), ('www.example.com', '/en/'),
            ('net', '/es/'), ('net', '/fr/')),
    parts AS (
        SELECT page_id,
            coalesce({_lower_sql("regexp_extract(url, '://([^/?#]*)', 1)")}, '') AS host,
            coalesce(regexp_extract(url, '://[^/?#]*([^?#]*)', 1), '') AS path
        FROM pages)
    SELECT page_id, host, path,
        arg_max(rule_host || rule_path, length(rule_host || rule_path)) AS rule
    FROM parts LEFT JOIN rules
        ON (host = rule_host OR ends_with(host, '.' || rule_host)) AND starts_with(path, rule_path)
    GROUP BY ALL"""
