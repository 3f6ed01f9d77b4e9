WITH monthly AS {{monthly_series}},
splits AS (
    SELECT cut_comuna, delito, s.fecha AS shift_month,
           avg(m.delito_n) FILTER (m.fecha < s.fecha) AS mean_before,
           avg(m.delito_n) FILTER (m.fecha >= s.fecha) AS mean_after,
           count(*) FILTER (m.fecha < s.fecha) AS n_before,
           count(*) FILTER (m.fecha >= s.fecha) AS n_after,
           n_before * var_pop(m.delito_n) FILTER (m.fecha < s.fecha)
               + n_after * var_pop(m.delito_n) FILTER (m.fecha >= s.fecha) AS remaining,
           if(min(m.delito_n) = max(m.delito_n), 0, 1 - remaining / (count(*) * var_pop(m.delito_n))) AS gain
    FROM monthly s JOIN monthly m USING (cut_comuna, delito)
    GROUP BY cut_comuna, delito, s.fecha
    HAVING count(*) >= 24 AND n_before >= 6 AND n_after >= 6
), best AS (
    SELECT * FROM splits QUALIFY gain >= max(gain) OVER (PARTITION BY cut_comuna, delito) - 1e-9
)
SELECT cut_comuna, delito, shift_month, mean_before, mean_after, gain
FROM best
QUALIFY shift_month = min(shift_month) OVER (PARTITION BY cut_comuna, delito)
