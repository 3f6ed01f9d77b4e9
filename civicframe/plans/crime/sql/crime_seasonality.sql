WITH complete AS (
    SELECT * FROM {{monthly_series}} QUALIFY count(*) OVER (PARTITION BY cut_comuna, delito, anio) = 12
), totals AS (
    SELECT cut_region, delito, CAST(month(fecha) AS INT) AS mes, count(*) AS n_years, sum(delito_n) AS total
    FROM complete LEFT JOIN {{commune_directory}} USING (cut_comuna)
    GROUP BY 1, 2, 3
)
SELECT *, 12 * total / nullif(sum(total) OVER (PARTITION BY cut_region, delito), 0) AS season_index
FROM totals
