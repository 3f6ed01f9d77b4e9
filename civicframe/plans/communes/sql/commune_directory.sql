WITH chosen AS (
    SELECT cut_comuna, comuna, cut_region, region,
           count(*) OVER code AS n_rows,
           count(DISTINCT (comuna, cut_region, region)) OVER code AS n_variants
    FROM communes
    WHERE cut_comuna IS NOT NULL
    WINDOW code AS (PARTITION BY cut_comuna)
    QUALIFY row_number() OVER (code ORDER BY comuna NULLS LAST, cut_region NULLS LAST, region NULLS LAST) = 1
)
SELECT *, count(comuna) OVER (PARTITION BY comuna) > 1 AS name_shared
FROM chosen
