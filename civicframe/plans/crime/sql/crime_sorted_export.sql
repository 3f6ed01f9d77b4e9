SELECT row_number() OVER (ORDER BY cut_comuna, fecha NULLS LAST, delito, delito_n NULLS LAST) AS row_no, *
FROM (SELECT cut_comuna, fecha, delito, CASE WHEN isfinite(delito_n) THEN delito_n END AS delito_n FROM crime_history)
