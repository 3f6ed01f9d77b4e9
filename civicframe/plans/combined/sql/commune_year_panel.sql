WITH grid AS (
    SELECT cut_comuna, CAST(unnest(range(2019, 2023)) AS INT) AS anio, comuna, cut_region
    FROM {{commune_directory}}
    WHERE comuna IS NOT NULL
), crime AS (
    SELECT cut_comuna, anio, sum(delito_n) AS crime_n, count(DISTINCT fecha) AS n_months
    FROM {{monthly_series}}
    GROUP BY cut_comuna, anio
)
SELECT grid.*, residents, maintained_per_resident, toneladas, rate AS recovery_rate, crime_n,
       CAST(coalesce(n_months, 0) AS INT) AS crime_months,
       CASE WHEN n_months = 12 AND residents > 0 THEN crime_n * 100000 / residents END AS crime_rate
FROM grid
LEFT JOIN {{green_area_per_resident}} USING (cut_comuna, anio)
LEFT JOIN {{recycling_rate}} USING (cut_comuna, anio)
LEFT JOIN crime USING (cut_comuna, anio)
