SELECT cut_comuna, anio, comuna, cut_region, count(*) AS n_records,
       sum(toneladas) AS toneladas,
       coalesce(sum(toneladas) FILTER (tipo_tratamiento = 'Valorización'), 0) AS recovered,
       recovered / nullif(sum(toneladas), 0) AS rate
FROM {{waste_records_current}} JOIN {{commune_directory}} USING (cut_comuna)
WHERE anio IS NOT NULL AND toneladas >= 0 AND comuna IS NOT NULL
GROUP BY cut_comuna, anio, comuna, cut_region
