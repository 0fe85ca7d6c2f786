WITH ids AS (
    SELECT entity_id AS molregno, count(*) AS n_ids, min(public_id) AS first_id
    FROM public_ids WHERE entity_type = 'COMPOUND' AND entity_id IS NOT NULL GROUP BY entity_id
), problems AS (
    SELECT molregno, 'no_id' AS problem FROM compound_structures ANTI JOIN ids USING (molregno)
    UNION ALL SELECT molregno, 'several_ids' FROM ids WHERE n_ids > 1
    UNION ALL SELECT molregno, 'no_structure_row' FROM ids ANTI JOIN compound_structures USING (molregno)
    UNION ALL SELECT molregno, 'null_molfile' FROM compound_structures WHERE molfile IS NULL
)
SELECT molregno, problem, coalesce(n_ids, 0) AS n_ids, first_id FROM problems LEFT JOIN ids USING (molregno)
