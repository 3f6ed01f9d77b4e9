WITH areas AS (
    SELECT cut_comuna, anio, cut_region, maintained_per_resident AS x, residents AS w
    FROM {{green_area_per_resident}} LEFT JOIN {{commune_directory}} USING (cut_comuna)
    WHERE maintained_per_resident IS NOT NULL
), members AS (
    SELECT 'region' AS nivel, * FROM areas
    UNION ALL SELECT 'pais', * REPLACE (NULL AS cut_region) FROM areas
), differences AS (
    SELECT a.*, sum(a.w * b.w * abs(a.x - b.x)) AS difference
    FROM members a
    JOIN members b ON a.nivel = b.nivel AND a.anio = b.anio AND a.cut_region IS NOT DISTINCT FROM b.cut_region
    GROUP BY ALL
)
SELECT nivel, anio, cut_region, count(*) AS n_communes,
       sum(w * x) / sum(w) AS per_resident,
       sum(difference) / nullif(2 * per_resident * sum(w) * sum(w), 0) AS gini
FROM differences
GROUP BY nivel, anio, cut_region
