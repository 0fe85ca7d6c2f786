WITH RECURSIVE population AS (SELECT count(DISTINCT id) AS n FROM ${postings}),
held AS (
    SELECT * FROM ${postings}
    QUALIFY count(*) OVER (PARTITION BY fragment_h4) >= greatest(5, (FROM population) / 2000)
), combinations AS (
    SELECT id, [fragment_h4] AS fragments FROM held
    UNION ALL
    SELECT id, list_append(fragments, fragment_h4) FROM combinations JOIN held USING (id)
    WHERE fragment_h4 > fragments[-1] AND len(fragments) < 4
)
SELECT fragments, len(fragments)::int AS n_fragments, count(*) AS n_ids, count(*) / (FROM population) AS support
FROM combinations WHERE len(fragments) > 1
GROUP BY fragments HAVING count(*) >= greatest(5, (FROM population) / 2000)
