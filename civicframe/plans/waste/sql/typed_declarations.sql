WITH readings AS {{number_cleaning}}
SELECT w.* EXCLUDE (anio),
       TRY_CAST(y.whole AS INT) AS anio,
       c.whole AS cut_comuna,
       t.comma AS toneladas,
       nullif(nullif(trim(tratamiento_nivel_3, ' ' || chr(9)), ''), 'NA') AS tratamiento,
       CASE WHEN tratamiento IN ('Compostaje', 'Preparación para reutilización', 'Reciclaje', 'Valorización')
                THEN 'list'
            WHEN contains(tratamiento, 'Recicl') OR contains(tratamiento, 'recicl') THEN 'pattern'
            ELSE 'default' END AS matched_by,
       if(matched_by = 'default', 'Eliminación', 'Valorización') AS tipo_tratamiento
FROM waste_records w
LEFT JOIN readings y ON y.raw_text = w.anio
LEFT JOIN readings c ON c.raw_text = w.id_comuna
LEFT JOIN readings t ON t.raw_text = w.cantidad_toneladas
