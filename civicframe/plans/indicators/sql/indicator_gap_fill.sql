WITH known AS (
    SELECT * FROM {{indicator_current}} WHERE valor >= 0
), wanted AS (
    SELECT *, CAST(unnest(range(2019, 2023)) AS INT) AS anio FROM (SELECT DISTINCT variable_id, cut_comuna FROM known)
)
SELECT w.variable_id, w.cut_comuna, w.anio,
       CASE WHEN b.anio < a.anio THEN b.valor + (a.valor - b.valor) * (w.anio - b.anio) / (a.anio - b.anio)
            ELSE b.valor END AS valor,
       CASE WHEN b.anio = w.anio THEN 'observed'
            WHEN b.anio < a.anio THEN 'interpolated'
            WHEN b.anio IS NOT NULL THEN 'carried'
            ELSE 'missing' END AS origin
FROM wanted w
ASOF LEFT JOIN known b ON b.variable_id = w.variable_id AND b.cut_comuna = w.cut_comuna AND w.anio >= b.anio
ASOF LEFT JOIN known a ON a.variable_id = w.variable_id AND a.cut_comuna = w.cut_comuna AND w.anio <= a.anio
