SELECT fragment_h4, page_no, count(*)::int AS n_ids, min(id) AS first_id, max(id) AS last_id,
       list(id ORDER BY id) AS ids
FROM (SELECT *, ((row_number() OVER (PARTITION BY fragment_h4 ORDER BY id) - 1) // 1000)::int AS page_no
      FROM ${postings})
GROUP BY fragment_h4, page_no
