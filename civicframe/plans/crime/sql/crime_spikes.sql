WITH baselines AS (
    SELECT cut_comuna, delito, fecha, delito_n,
           CAST(count(*) OVER year_before AS INT) AS n_months,
           avg(delito_n) OVER year_before AS baseline_mean,
           greatest(stddev_samp(delito_n) OVER year_before, 1) AS spread
    FROM {{monthly_series}}
    WINDOW year_before AS (
        PARTITION BY cut_comuna, delito ORDER BY fecha
        RANGE BETWEEN INTERVAL 12 MONTH PRECEDING AND INTERVAL 1 MONTH PRECEDING
    )
)
SELECT *, (delito_n - baseline_mean) / spread AS score
FROM baselines
WHERE n_months >= 9 AND score > 3.000001
