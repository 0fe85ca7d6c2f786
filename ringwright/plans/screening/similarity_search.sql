SELECT search_id, (row_number() OVER (PARTITION BY search_id ORDER BY similarity DESC, id))::int AS rank_no,
       id, n_shared, similarity
FROM (SELECT *, n_shared / (n_wanted + n_held - n_shared) AS similarity FROM ${search_overlaps})
QUALIFY rank_no <= 20
