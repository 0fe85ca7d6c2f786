WITH held AS (
    SELECT DISTINCT * FROM (SELECT source, id, unnest([1, 2, 3, 4, 5]) AS layer, unnest([h1, h2, h3, h4, h5]) AS key
                            FROM loaded_fragments)
), sized AS (
    SELECT *, count(key) OVER (PARTITION BY source, layer, key) AS n FROM held
)
SELECT source, layer, count(DISTINCT id) FILTER (key IS NOT NULL) AS n_ids, count(DISTINCT key) AS n_keys,
       count(DISTINCT key) FILTER (n > 1) AS n_shared_keys, max(n) AS largest_group,
       first(key ORDER BY n DESC, key) AS largest_key
FROM sized GROUP BY source, layer
