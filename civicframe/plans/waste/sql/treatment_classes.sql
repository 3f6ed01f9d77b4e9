SELECT tratamiento, tipo_tratamiento, matched_by, count(*) AS n_rows,
       count(*) FILTER (
           tratamiento_nivel_1 IN ('Valorización', 'Eliminación') AND tratamiento_nivel_1 <> tipo_tratamiento
       ) AS n_disputed
FROM {{typed_declarations}}
GROUP BY tratamiento, tipo_tratamiento, matched_by
