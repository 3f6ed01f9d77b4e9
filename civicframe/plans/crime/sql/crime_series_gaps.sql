WITH monthly AS (
    SELECT cut_comuna, delito, datediff('month', DATE '2000-01-01', fecha) AS t FROM {{monthly_series}}
), series AS (
    SELECT DISTINCT cut_comuna, delito, min(t) OVER () AS first_t, max(t) OVER () AS last_t FROM monthly
), absent AS (
    SELECT *, t - row_number() OVER (PARTITION BY cut_comuna, delito ORDER BY t) AS run
    FROM (SELECT *, unnest(range(first_t, last_t + 1)) AS t FROM series) ANTI JOIN monthly USING (cut_comuna, delito, t)
)
SELECT cut_comuna, delito,
       CAST(DATE '2000-01-01' + to_months(min(t)) AS DATE) AS gap_start,
       CAST(DATE '2000-01-01' + to_months(max(t)) AS DATE) AS gap_end,
       CAST(count(*) AS INT) AS n_months,
       CASE WHEN min(t) = first_t THEN 'leading' WHEN max(t) = last_t THEN 'trailing' ELSE 'inner' END AS kind
FROM absent
GROUP BY cut_comuna, delito, run, first_t, last_t
