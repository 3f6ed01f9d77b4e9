SELECT c.variable_id, variable_name, unit,
       count(DISTINCT (code, year)) FILTER (code IS NOT NULL) AS n_figures,
       count(DISTINCT code) AS n_communes,
       min(year) AS first_year,
       max(year) AS last_year
FROM indicator_catalogue c
LEFT JOIN indicator_values v ON v.variable_id = c.variable_id AND code IS NOT NULL AND isfinite(value)
WHERE category_id = 376
GROUP BY c.variable_id, variable_name, unit
