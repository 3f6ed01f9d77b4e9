SELECT record_id, received_at, count(DISTINCT received_at) OVER (PARTITION BY record_id) AS n_versions,
       anio, cut_comuna, id_establecimiento, residuo, tratamiento, toneladas, tipo_tratamiento
FROM {{typed_declarations}}
QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY received_at DESC) = 1
