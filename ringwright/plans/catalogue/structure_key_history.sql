WITH starts AS (
    SELECT * FROM (SELECT DISTINCT source, id, created, h4, h5 FROM loaded_fragments)
    WINDOW loads AS (PARTITION BY source, id ORDER BY created, h4 NULLS FIRST, h5 NULLS FIRST)
    QUALIFY row_number() OVER loads = 1
         OR h4 IS DISTINCT FROM lag(h4) OVER loads OR h5 IS DISTINCT FROM lag(h5) OVER loads
)
SELECT source, id, (row_number() OVER loads)::int AS version, h4, h5, created AS valid_from,
       lead(created) OVER loads AS valid_to
FROM starts
WINDOW loads AS (PARTITION BY source, id ORDER BY created, h4 NULLS FIRST, h5 NULLS FIRST)
