SELECT column_name, label, row_number() OVER (PARTITION BY column_name ORDER BY label) AS level_no, count(*) AS n_rows
FROM waste_records
UNPIVOT (label FOR column_name IN (
    anio, id_comuna, comuna, residuo, cantidad_toneladas, tratamiento_nivel_1, tratamiento_nivel_3, observacion
))
GROUP BY column_name, label
