WITH held AS (
    SELECT DISTINCT source, key_column, key
    FROM (UNPIVOT loaded_fragments ON h1, h2, h3, h4, h5, fragment_h4 INTO NAME key_column VALUE key)
), sized AS (
    SELECT *, count(*) OVER (PARTITION BY source, key_column) AS n FROM held
)
SELECT key_column, a.source AS source_a, b.source AS source_b, a.n AS n_a, b.n AS n_b, count(*) AS n_shared,
       count(*) / (a.n + b.n - count(*)) AS jaccard
FROM sized a JOIN sized b USING (key_column, key)
WHERE a.source < b.source
GROUP BY key_column, a.source, b.source, a.n, b.n
