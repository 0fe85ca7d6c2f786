WITH RECURSIVE members AS ${chemotype_members},
links AS MATERIALIZED ${similar_neighbours},
reach(set_id, origin) AS (
    SELECT DISTINCT set_id, set_id FROM members
    UNION
    SELECT neighbour, origin FROM reach JOIN links USING (set_id) WHERE origin < neighbour
)
SELECT id, series_id, count(*) OVER (PARTITION BY series_id) AS series_size
FROM members JOIN (SELECT set_id, min(origin) AS series_id FROM reach GROUP BY set_id) USING (set_id)
