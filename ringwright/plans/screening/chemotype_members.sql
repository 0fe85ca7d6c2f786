SELECT id, fragments, min(id) OVER (PARTITION BY fragments) AS set_id, count(*) OVER (PARTITION BY fragments) AS n_ids
FROM (SELECT id, list(fragment_h4 ORDER BY fragment_h4) AS fragments FROM ${postings} GROUP BY id)
