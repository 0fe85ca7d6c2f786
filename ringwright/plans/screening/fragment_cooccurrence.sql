WITH held AS (SELECT *, count(*) OVER (PARTITION BY fragment_h4) AS n FROM ${postings})
SELECT a.fragment_h4 AS fragment_a, b.fragment_h4 AS fragment_b, count(*) AS n_both, a.n AS n_a, b.n AS n_b,
       count(*) * (SELECT count(DISTINCT id) FROM held) / (a.n * b.n) AS lift
FROM held a JOIN held b ON a.id = b.id AND a.fragment_h4 < b.fragment_h4
GROUP BY a.fragment_h4, b.fragment_h4, a.n, b.n
HAVING count(*) >= 5
