WITH timed AS (
    SELECT *, datediff('month', min(fecha) OVER (PARTITION BY cut_comuna, delito), fecha) AS t FROM {{monthly_series}}
)
SELECT cut_comuna, delito, CAST(count(*) AS INT) AS n_months,
       regr_intercept(delito_n, t) AS intercept,
       regr_slope(delito_n, t) AS slope,
       CASE WHEN min(delito_n) < max(delito_n) THEN regr_r2(delito_n, t) END AS r2
FROM timed
GROUP BY cut_comuna, delito
HAVING count(*) >= 12
