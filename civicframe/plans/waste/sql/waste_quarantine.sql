SELECT record_id, received_at,
       list_filter([
           CASE WHEN anio IS NULL THEN 'year' END,
           CASE WHEN cut_comuna IS NULL THEN 'code' END,
           CASE WHEN cut_comuna IS NOT NULL AND is_named IS NULL THEN 'commune' END,
           CASE WHEN toneladas IS NULL THEN 'amount' END,
           CASE WHEN toneladas < 0 THEN 'negative' END,
           CASE WHEN regexp_matches(cantidad_toneladas, '\.(\d{1,2}(\D|$)|\d{4})') THEN 'decimal_point' END,
           CASE WHEN tratamiento IS NULL THEN 'treatment' END
       ], lambda reason: reason IS NOT NULL) AS reasons
FROM {{typed_declarations}}
LEFT JOIN (SELECT DISTINCT cut_comuna, true AS is_named FROM communes WHERE comuna IS NOT NULL) USING (cut_comuna)
WHERE len(reasons) > 0
