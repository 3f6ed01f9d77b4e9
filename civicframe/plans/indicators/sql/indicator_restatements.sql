WITH per_extract AS (
    SELECT variable_id, code AS cut_comuna, year AS anio, extracted_at AS t, max(value) FILTER (isfinite(value)) AS v
    FROM indicator_values
    WHERE code IS NOT NULL
    GROUP BY variable_id, code, year, extracted_at
),
steps AS (
    SELECT *, row_number() OVER figure > 1 AND v IS DISTINCT FROM lag(v) OVER figure AS changed
    FROM per_extract
    WINDOW figure AS (PARTITION BY variable_id, cut_comuna, anio ORDER BY t)
)
SELECT variable_id, cut_comuna, anio,
       min(t) AS first_extracted_at, first(v ORDER BY t) AS first_valor,
       max(t) AS extracted_at, last(v ORDER BY t) AS valor,
       min(v) AS lowest, max(v) AS highest, valor / nullif(first_valor, 0) AS ratio
FROM steps
GROUP BY variable_id, cut_comuna, anio
HAVING bool_or(changed)
