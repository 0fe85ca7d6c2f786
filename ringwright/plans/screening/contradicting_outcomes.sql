SELECT assay_id, h4, count(*) FILTER (active = 1) AS n_active, count(*) FILTER (active = 0) AS n_inactive,
       min(id) FILTER (active = 1) AS first_active, min(id) FILTER (active = 0) AS first_inactive
FROM (
    SELECT assay_id, h4, id, max(active) AS active
    FROM assay_labels JOIN loaded_fragments USING (id) WHERE active IN (0, 1) AND h4 IS NOT NULL GROUP BY ALL
)
GROUP BY assay_id, h4 HAVING min(active) < max(active)
