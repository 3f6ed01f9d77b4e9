WITH totals AS (
    SELECT cut_comuna, anio, delito, round(sum(delito_n), 6) AS total
    FROM {{monthly_series}}
    GROUP BY cut_comuna, anio, delito
    HAVING count(*) = 12
), rates AS (
    SELECT cut_comuna, anio, delito, cut_region, total, valor AS residents, total * 100000 / valor AS rate
    FROM totals
    JOIN {{indicator_current}} USING (cut_comuna, anio)
    LEFT JOIN {{commune_directory}} USING (cut_comuna)
    WHERE variable_id = 9001 AND valor > 0
)
SELECT *,
       rank() OVER (PARTITION BY anio, delito ORDER BY rate DESC) AS national_rank,
       rank() OVER (PARTITION BY anio, delito, cut_region ORDER BY rate DESC) AS regional_rank
FROM rates
