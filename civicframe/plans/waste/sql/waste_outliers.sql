WITH centred AS (
    SELECT *, ln(toneladas) AS x, median(ln(toneladas)) OVER (PARTITION BY residuo) AS m
    FROM {{waste_records_current}}
    WHERE toneladas > 0
)
SELECT record_id, residuo, toneladas, exp(m) AS typical,
       0.6745 * (x - m) / nullif(median(abs(x - m)) OVER (PARTITION BY residuo), 0) AS score
FROM centred
QUALIFY abs(score) > 3.5
