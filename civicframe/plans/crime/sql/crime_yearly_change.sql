WITH monthly AS {{monthly_series}}
SELECT m.cut_comuna, m.delito, m.anio,
       sum(m.delito_n) AS total,
       CAST(count(p.delito_n) AS INT) AS n_paired,
       sum(m.delito_n) FILTER (p.delito_n IS NOT NULL) AS current_n,
       sum(p.delito_n) AS previous_n,
       current_n / nullif(previous_n, 0) AS ratio
FROM monthly m
LEFT JOIN monthly p ON p.cut_comuna = m.cut_comuna AND p.delito = m.delito AND p.fecha = m.fecha - INTERVAL 1 YEAR
GROUP BY m.cut_comuna, m.delito, m.anio
