SELECT cut_comuna, delito, CAST(date_trunc('month', fecha) AS DATE) AS fecha, CAST(year(fecha) AS INT) AS anio,
       sum(delito_n) AS delito_n
FROM crime_history
WHERE fecha IS NOT NULL AND isfinite(delito_n) AND delito_n >= 0
GROUP BY 1, 2, 3, 4
