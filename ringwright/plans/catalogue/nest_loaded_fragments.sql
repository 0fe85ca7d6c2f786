WITH entries AS (
    SELECT source, id, fragment_h4, first(fragment_smiles ORDER BY created DESC, fragment_smiles DESC) AS text
    FROM loaded_fragments WHERE fragment_h4 IS NOT NULL AND fragment_smiles IS NOT NULL GROUP BY ALL
), nested AS (
    SELECT source, id, list(fragment_h4 ORDER BY fragment_h4) AS fragment_keys,
           list(text ORDER BY fragment_h4) AS fragment_texts
    FROM entries GROUP BY ALL
)
SELECT source, id, coalesce(len(fragment_keys), 0)::int AS n_fragments, fragment_keys, fragment_texts
FROM (SELECT DISTINCT source, id FROM loaded_fragments) LEFT JOIN nested USING (source, id)
