WITH figures AS (
    SELECT *, min(valor) OVER (PARTITION BY variable_id) AS lo, max(valor) OVER (PARTITION BY variable_id) AS hi
    FROM {{indicator_current}}
    WHERE valor IS NOT NULL
), bins AS (
    SELECT *, (hi - lo) / 30 AS width, CAST(unnest(range(1, if(lo = hi, 2, 31))) AS INT) AS bin
    FROM (SELECT DISTINCT variable_id, anio, lo, hi FROM figures)
), placed AS (
    SELECT variable_id, anio, cut_comuna,
           greatest(count(*) FILTER (valor - (bins.lo + (bins.bin - 1) * width) > 1e-7 * width), 1) AS bin
    FROM figures JOIN bins USING (variable_id, anio)
    GROUP BY variable_id, anio, cut_comuna
)
SELECT variable_id, anio, bin,
       lo + (bin - 1) * width AS lower,
       if(bin = 30, hi, lo + bin * width) AS upper,
       count(cut_comuna) AS n
FROM bins LEFT JOIN placed USING (variable_id, anio, bin)
GROUP BY 1, 2, 3, 4, 5
