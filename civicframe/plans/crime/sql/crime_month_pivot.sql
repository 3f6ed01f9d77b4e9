SELECT cut_comuna, anio, delito,
       sum(delito_n) FILTER (month(fecha) = 1) AS enero,
       sum(delito_n) FILTER (month(fecha) = 2) AS febrero,
       sum(delito_n) FILTER (month(fecha) = 3) AS marzo,
       sum(delito_n) FILTER (month(fecha) = 4) AS abril,
       sum(delito_n) FILTER (month(fecha) = 5) AS mayo,
       sum(delito_n) FILTER (month(fecha) = 6) AS junio,
       sum(delito_n) FILTER (month(fecha) = 7) AS julio,
       sum(delito_n) FILTER (month(fecha) = 8) AS agosto,
       sum(delito_n) FILTER (month(fecha) = 9) AS septiembre,
       sum(delito_n) FILTER (month(fecha) = 10) AS octubre,
       sum(delito_n) FILTER (month(fecha) = 11) AS noviembre,
       sum(delito_n) FILTER (month(fecha) = 12) AS diciembre,
       sum(delito_n) AS total,
       CAST(count(*) AS INT) AS n_months
FROM {{monthly_series}}
GROUP BY cut_comuna, anio, delito
