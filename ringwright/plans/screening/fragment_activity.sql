WITH held AS ${postings},
tested AS (
    SELECT assay_id, id, max(active) AS active FROM assay_labels
    WHERE active IN (0, 1) AND id IN (SELECT id FROM held) GROUP BY ALL
), rates AS (
    SELECT assay_id, sum(active) / count(*) AS assay_rate FROM tested GROUP BY assay_id
)
SELECT assay_id, fragment_h4, count(*) AS n_tested, sum(active)::bigint AS n_active,
       sum(active) / count(*) AS hit_rate, sum(active) / count(*) / nullif(assay_rate, 0) AS lift
FROM tested JOIN held USING (id) JOIN rates USING (assay_id)
GROUP BY assay_id, fragment_h4, assay_rate
HAVING count(*) >= 5
