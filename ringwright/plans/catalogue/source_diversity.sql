WITH weights AS (
    SELECT source, fragment_h4, count(DISTINCT id) AS weight
    FROM loaded_fragments WHERE fragment_h4 IS NOT NULL GROUP BY ALL
), placed AS (
    SELECT *, sum(weight) OVER (PARTITION BY source) AS total, count(*) OVER (PARTITION BY fragment_h4) AS n_sources,
           sum(weight) OVER (PARTITION BY source ORDER BY weight DESC, fragment_h4) - weight AS heavier
    FROM weights
)
SELECT source,
       (SELECT count(DISTINCT id) FROM loaded_fragments l
        WHERE l.source = placed.source AND fragment_h4 IS NOT NULL) AS n_ids,
       count(*) AS n_fragments, count(*) FILTER (weight = 1) AS n_singletons,
       count(*) FILTER (n_sources = 1) AS n_exclusive,
       -sum(weight / total * log2(weight / total)) AS entropy, count(*) FILTER (2 * heavier < total) AS n_for_half
FROM placed GROUP BY source
