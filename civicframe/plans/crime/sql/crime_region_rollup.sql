WITH located AS (
    SELECT * FROM {{monthly_series}} LEFT JOIN {{commune_directory}} USING (cut_comuna)
)
SELECT 'comuna' AS nivel, anio, delito, cut_region, cut_comuna,
       sum(delito_n) AS total, count(DISTINCT cut_comuna) AS n_communes
FROM located GROUP BY anio, delito, cut_region, cut_comuna
UNION ALL
SELECT 'region', anio, delito, cut_region, NULL, sum(delito_n), count(DISTINCT cut_comuna)
FROM located GROUP BY anio, delito, cut_region
UNION ALL
SELECT 'pais', anio, delito, NULL, NULL, sum(delito_n), count(DISTINCT cut_comuna)
FROM located GROUP BY anio, delito
