WITH RECURSIVE held AS (SELECT DISTINCT id, h4 FROM loaded_fragments),
links AS (SELECT DISTINCT a.id AS a, b.id AS b FROM held a JOIN held b USING (h4)),
reach(id, origin) AS (
    SELECT DISTINCT id, id FROM held
    UNION
    SELECT b, origin FROM reach JOIN links ON a = id WHERE origin < b
)
SELECT id, min(origin) AS cluster_id, count(*) OVER (PARTITION BY min(origin)) AS cluster_size FROM reach GROUP BY id
