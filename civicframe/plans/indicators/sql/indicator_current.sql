SELECT variable_id, code AS cut_comuna, year AS anio, municipality AS comuna,
       CASE WHEN isfinite(value) THEN value END AS valor, extracted_at
FROM indicator_values
WHERE code IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY variable_id, code, year ORDER BY extracted_at DESC, valor DESC NULLS LAST, municipality NULLS LAST
) = 1
