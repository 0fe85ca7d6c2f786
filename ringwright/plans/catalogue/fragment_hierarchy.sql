WITH RECURSIVE held AS (
    SELECT *, count(*) OVER (PARTITION BY fragment_h4) AS n_ids FROM ${postings}
), covers AS (
    SELECT f.fragment_h4, g.fragment_h4 AS above, g.n_ids
    FROM held f JOIN held g ON f.id = g.id AND g.n_ids > f.n_ids
    GROUP BY f.fragment_h4, f.n_ids, g.fragment_h4, g.n_ids HAVING count(*) = f.n_ids
), nodes AS (
    SELECT fragment_h4, f.n_ids, first(above ORDER BY covers.n_ids, above) AS parent_h4
    FROM (SELECT DISTINCT fragment_h4, n_ids FROM held) f LEFT JOIN covers USING (fragment_h4) GROUP BY ALL
), tree AS (
    SELECT *, fragment_h4 AS root_h4, 0 AS depth FROM nodes WHERE parent_h4 IS NULL
    UNION ALL
    SELECT nodes.*, root_h4, depth + 1 FROM nodes JOIN tree ON nodes.parent_h4 = tree.fragment_h4
)
SELECT * FROM tree
