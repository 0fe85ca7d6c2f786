SELECT layer, fine_key, list_sort(list(DISTINCT coarse_key)) AS coarse_keys, count(DISTINCT id) AS n_ids
FROM (SELECT id, unnest([2, 3, 4, 5]) AS layer, unnest([h2, h3, h4, h5]) AS fine_key,
             unnest([h1, h2, h3, h4]) AS coarse_key
      FROM loaded_fragments)
WHERE fine_key IS NOT NULL AND coarse_key IS NOT NULL
GROUP BY layer, fine_key
HAVING count(DISTINCT coarse_key) > 1
