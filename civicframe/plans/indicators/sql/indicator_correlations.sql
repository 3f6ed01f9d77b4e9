WITH known AS (
    SELECT * FROM {{indicator_current}} WHERE valor >= 0
), ranked AS (
    SELECT anio, a.variable_id AS variable_a, b.variable_id AS variable_b,
           (rank() OVER (pair ORDER BY a.valor) + count(*) OVER (pair ORDER BY a.valor)) / 2 AS rank_a,
           (rank() OVER (pair ORDER BY b.valor) + count(*) OVER (pair ORDER BY b.valor)) / 2 AS rank_b
    FROM known a JOIN known b USING (cut_comuna, anio)
    WHERE a.variable_id < b.variable_id
    WINDOW pair AS (PARTITION BY anio, a.variable_id, b.variable_id)
)
SELECT anio, variable_a, variable_b, count(*) AS n_communes,
       CASE WHEN min(rank_a) < max(rank_a) AND min(rank_b) < max(rank_b) THEN corr(rank_a, rank_b) END AS rho
FROM ranked
GROUP BY anio, variable_a, variable_b
HAVING count(*) >= 3
