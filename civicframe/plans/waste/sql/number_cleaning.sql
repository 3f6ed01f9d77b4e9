WITH texts AS (
    SELECT raw_text, count(*) AS n_cells
    FROM (SELECT unnest([anio, id_comuna, cantidad_toneladas]) AS raw_text FROM waste_records)
    WHERE raw_text IS NOT NULL
    GROUP BY raw_text
), readings AS (
    SELECT *,
           regexp_extract(raw_text, '^[\s\v]*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)[\s\v]*$', 1) AS number,
           TRY_CAST(number AS DOUBLE) AS p,
           regexp_extract(raw_text, '-?(?:\d[\d.]*(?:,\d*)?|,\d+)(?:[eE][+-]?\d+)?') AS amount,
           TRY_CAST(replace(replace(amount, '.', ''), ',', '.') AS DOUBLE) AS c
    FROM texts
)
SELECT raw_text, n_cells,
       CASE WHEN isfinite(p) THEN p END AS plain,
       CASE WHEN p = floor(p) AND abs(p) < pow(2, 53) THEN TRY_CAST(p AS BIGINT) END AS whole,
       CASE WHEN isfinite(c) THEN c END AS comma
FROM readings
