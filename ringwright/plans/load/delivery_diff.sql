WITH sides AS (
    SELECT id, side, list_sort(list(DISTINCT to_json([h1, h2, h3, h4, h5])::varchar)) AS keys,
           list_distinct(list(fragment_h4)) AS fragments
    FROM (SELECT *, 'delivered' AS side FROM ${good_lines}
          UNION ALL BY NAME SELECT *, 'stored' AS side FROM loaded_fragments)
    GROUP BY id, side
), compared AS (
    SELECT d.id, s.id IS NULL AS is_new, d.keys <> s.keys AS keys_differ,
           len(list_intersect(d.fragments, coalesce(s.fragments, []))) AS n_kept,
           len(d.fragments) - n_kept AS n_added, coalesce(len(s.fragments), 0) - n_kept AS n_removed
    FROM sides d LEFT JOIN sides s ON s.id = d.id AND s.side = 'stored'
    WHERE d.side = 'delivered'
)
SELECT id, CASE WHEN is_new THEN 'new'
                WHEN keys_differ THEN 'keys_changed'
                WHEN n_added > 0 OR n_removed > 0 THEN 'fragments_changed'
                ELSE 'same' END AS status,
       n_added, n_removed, n_kept
FROM compared
