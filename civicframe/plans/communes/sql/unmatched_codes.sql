WITH codes AS (
    SELECT 'crime_reports' AS source_table, cut_comuna FROM crime_reports
    UNION ALL SELECT 'crime_history', cut_comuna FROM crime_history
    UNION ALL SELECT 'indicator_values', code FROM indicator_values
    UNION ALL SELECT 'waste_records', cut_comuna FROM {{typed_declarations}}
)
SELECT source_table, cut_comuna,
       CASE WHEN cut_comuna IS NULL THEN 'no_code'
            WHEN cut_comuna IN (SELECT cut_comuna FROM communes) THEN 'unnamed'
            ELSE 'unknown' END AS reason,
       count(*) AS n_rows
FROM codes
WHERE NOT EXISTS (SELECT 1 FROM communes c WHERE c.cut_comuna = codes.cut_comuna AND c.comuna IS NOT NULL)
GROUP BY source_table, cut_comuna
