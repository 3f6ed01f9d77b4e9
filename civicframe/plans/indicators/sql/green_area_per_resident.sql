SELECT cut_comuna, anio,
       max(valor) FILTER (variable_id = 4037 AND valor >= 0) AS plazas,
       max(valor) FILTER (variable_id = 4039 AND valor >= 0) AS parques,
       max(valor) FILTER (variable_id = 512 AND valor >= 0) AS mantenida,
       max(valor) FILTER (variable_id = 9001 AND valor >= 0) AS residents,
       (plazas + parques) / nullif(residents, 0) AS public_per_resident,
       mantenida / nullif(residents, 0) AS maintained_per_resident
FROM {{indicator_current}}
WHERE anio BETWEEN 2019 AND 2022
GROUP BY cut_comuna, anio
HAVING bool_or(variable_id IN (4037, 4039, 512))
