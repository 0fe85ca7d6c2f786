WITH votes AS (
    SELECT *, count(DISTINCT id) OVER (PARTITION BY fragment_h4, fragment_smiles) AS n
    FROM loaded_fragments WHERE fragment_h4 IS NOT NULL
)
SELECT fragment_h4, any_value(fragment_smiles ORDER BY n DESC, fragment_smiles) AS fragment_smiles,
       count(DISTINCT fragment_smiles) AS n_texts, count(DISTINCT id) AS n_ids, count(DISTINCT h4) AS n_parents,
       count(DISTINCT source) AS n_sources, min(created) AS first_created
FROM votes GROUP BY fragment_h4
