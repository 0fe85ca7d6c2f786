WITH held AS (
    SELECT set_id, n_ids, len(fragments) AS size, unnest(fragments) AS fragment
    FROM ${chemotype_members} WHERE id = set_id
)
SELECT a.set_id AS set_a, b.set_id AS set_b, count(*)::int AS n_shared,
       count(*) / (a.size + b.size - count(*)) AS similarity, a.n_ids AS ids_a, b.n_ids AS ids_b
FROM held a JOIN held b ON a.fragment = b.fragment AND a.set_id < b.set_id
GROUP BY a.set_id, b.set_id, a.size, b.size, a.n_ids, b.n_ids
HAVING similarity >= 0.5
