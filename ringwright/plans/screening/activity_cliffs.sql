WITH outcomes AS (
    SELECT assay_id, set_id, max(active) AS active
    FROM assay_labels JOIN ${chemotype_members} USING (id) WHERE active IN (0, 1) GROUP BY ALL
)
SELECT assay_id, set_id, count(*) AS n_inactive,
       first(neighbour ORDER BY similarity DESC, neighbour) AS nearest_inactive, max(similarity) AS similarity
FROM outcomes hit JOIN ${similar_neighbours} USING (set_id)
WHERE active = 1
  AND EXISTS (FROM outcomes miss WHERE miss.assay_id = hit.assay_id AND miss.set_id = neighbour AND miss.active = 0)
GROUP BY assay_id, set_id
