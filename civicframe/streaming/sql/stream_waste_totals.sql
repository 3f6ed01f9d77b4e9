SELECT cut_comuna, anio, tipo_tratamiento, comuna, count(*) AS n_records, sum(toneladas) AS toneladas
FROM {{waste_records_current}} JOIN {{commune_directory}} USING (cut_comuna)
WHERE anio IS NOT NULL AND toneladas >= 0 AND comuna IS NOT NULL
GROUP BY cut_comuna, anio, tipo_tratamiento, comuna
