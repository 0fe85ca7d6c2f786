WITH wanted AS (
    SELECT search_id, list(DISTINCT fragment_h4) AS fragments
    FROM fragment_searches WHERE fragment_h4 IS NOT NULL GROUP BY ALL
), held AS (
    SELECT id, list(fragment_h4) AS fragments FROM ${postings} GROUP BY id
)
SELECT search_id, id, len(list_intersect(wanted.fragments, held.fragments))::int AS n_shared,
       len(wanted.fragments)::int AS n_wanted, len(held.fragments)::int AS n_held
FROM wanted JOIN held ON list_has_any(wanted.fragments, held.fragments)
