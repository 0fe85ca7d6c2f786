WITH sample_ids AS (SELECT sample_id AS id FROM samples WHERE smiles_iso IS NOT NULL),
compound_ids AS (SELECT struc_id AS id FROM ${compound_relation}),
loads AS (SELECT id, count(h4) AS n_keyed, max(created) AS last_created FROM loaded_fragments GROUP BY id),
ids AS (
    SELECT id, id IN (FROM sample_ids) AS in_samples, id IN (FROM compound_ids) AS in_compounds
    FROM (FROM sample_ids UNION FROM compound_ids UNION SELECT id FROM loads)
)
SELECT id, in_samples, in_compounds,
       CASE WHEN NOT (in_samples OR in_compounds) THEN 'unregistered'
            WHEN n_keyed IS NULL THEN 'not_loaded'
            WHEN n_keyed = 0 THEN 'failed'
            ELSE 'loaded' END AS status,
       last_created
FROM ids LEFT JOIN loads USING (id)
