SELECT cut_comuna, delito, fecha, delito_n,
       sum(delito_n) OVER twelve AS rolling_n,
       CAST(count(*) OVER twelve AS INT) AS n_months,
       sum(delito_n) OVER (PARTITION BY cut_comuna, delito, anio ORDER BY fecha) AS year_to_date
FROM {{monthly_series}}
WINDOW twelve AS (PARTITION BY cut_comuna, delito ORDER BY fecha RANGE INTERVAL 11 MONTH PRECEDING)
