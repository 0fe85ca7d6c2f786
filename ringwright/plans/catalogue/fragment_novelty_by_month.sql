WITH dated AS (
    SELECT date_trunc('month', timezone('UTC', created))::date AS month_start, h4, fragment_h4 FROM loaded_fragments
), months AS (
    SELECT month_start, count(DISTINCT h4) AS n_parents, count(DISTINCT fragment_h4) AS n_fragments,
           (SELECT count(DISTINCT h4) FROM dated d WHERE d.month_start <= dated.month_start) AS total_parents,
           (SELECT count(DISTINCT fragment_h4) FROM dated d WHERE d.month_start <= dated.month_start) AS total_fragments
    FROM dated GROUP BY month_start
)
SELECT month_start, n_parents, n_fragments,
       total_parents - lag(total_parents, 1, 0) OVER (ORDER BY month_start) AS new_parents,
       total_fragments - lag(total_fragments, 1, 0) OVER (ORDER BY month_start) AS new_fragments, total_fragments
FROM months
