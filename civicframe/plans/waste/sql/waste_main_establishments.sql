WITH sums AS (
    SELECT cut_comuna, anio, id_establecimiento, round(sum(toneladas), 6) AS toneladas
    FROM {{waste_records_current}}
    WHERE cut_comuna IS NOT NULL AND anio IS NOT NULL AND id_establecimiento IS NOT NULL AND toneladas >= 0
    GROUP BY cut_comuna, anio, id_establecimiento
), shares AS (
    SELECT *, toneladas / sum(toneladas) OVER (PARTITION BY cut_comuna, anio) AS share FROM sums WHERE toneladas > 0
)
SELECT cut_comuna, anio, id_establecimiento, CAST(row_number() OVER largest_first AS INT) AS place,
       toneladas, share, sum(share) OVER largest_first AS running_share
FROM shares
WINDOW largest_first AS (PARTITION BY cut_comuna, anio ORDER BY toneladas DESC, id_establecimiento)
QUALIFY running_share - share < 0.799999999
