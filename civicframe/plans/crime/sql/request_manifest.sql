WITH fields AS (
    SELECT preset, fragment, 1 AS place, 'delitos_agrupados' AS name,
           list_transform(grupos, lambda g: CAST(g.code AS VARCHAR)) AS texts
    FROM request_presets
    UNION ALL SELECT preset, fragment, 2, 'delitos_agrupados_nombres', list_transform(grupos, lambda g: g.label)
    FROM request_presets
    UNION ALL SELECT preset, fragment, 3, 'delitos', list_transform(delitos, lambda d: CAST(d.code AS VARCHAR))
    FROM request_presets
    UNION ALL SELECT preset, fragment, 4, 'delitos_nombres', list_transform(delitos, lambda d: d.label)
    FROM request_presets
), pairs AS (
    SELECT preset, fragment, place, generate_subscripts(texts, 1) AS item,
           '&' || name || '%5B%5D='
               || replace(replace(replace(url_encode(unnest(texts)), '%20', '+'), '%2A', '*'), '~', '%7E') AS pair
    FROM fields
), selections AS (
    SELECT preset, coalesce(string_agg(pair, '' ORDER BY fragment, place, item), '') AS selection
    FROM (SELECT DISTINCT preset FROM request_presets) LEFT JOIN pairs USING (preset)
    GROUP BY preset
), codes AS (
    SELECT cut_comuna, CAST(unnest(range(2010, 2024)) AS INT) AS anio
    FROM (SELECT DISTINCT cut_comuna FROM communes WHERE cut_comuna IS NOT NULL)
)
SELECT cut_comuna, anio, preset,
       'medida=1&tipoVal=2&anio%5B%5D=' || anio
           || '&trimestre%5B%5D=' || array_to_string(range(1, 5), '&trimestre%5B%5D=')
           || '&mes%5B%5D=' || array_to_string(range(1, 13), '&mes%5B%5D=')
           || '&mes_nombres%5B%5D=' || array_to_string(
               ['Enero', 'Febrero', 'Marzo', 'Abril', 'Mayo', 'Junio',
                'Julio', 'Agosto', 'Septiembre', 'Octubre', 'Noviembre', 'Diciembre'], '&mes_nombres%5B%5D=')
           || selection || '&comuna%5B%5D=' || cut_comuna || '&seleccion=2&descarga=false' AS body,
       CAST(length(body) AS INT) AS content_length
FROM (SELECT *, unnest((SELECT list(selections) FROM selections), recursive := true) FROM codes)
