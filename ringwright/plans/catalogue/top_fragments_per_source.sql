SELECT source, (row_number() OVER (PARTITION BY source ORDER BY n_ids DESC, fragment_h4))::int AS rank_no,
       fragment_h4, n_ids, n_ids / all_ids AS share
FROM (SELECT source, fragment_h4, count(DISTINCT id) AS n_ids
      FROM loaded_fragments WHERE fragment_h4 IS NOT NULL GROUP BY ALL)
JOIN (SELECT source, count(DISTINCT id) AS all_ids FROM loaded_fragments GROUP BY ALL) USING (source)
QUALIFY rank_no <= 25
