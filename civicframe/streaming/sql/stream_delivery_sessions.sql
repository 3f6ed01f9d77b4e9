WITH versions AS (
    SELECT DISTINCT record_id, received_at, cut_comuna, toneladas
    FROM {{typed_declarations}}
    WHERE cut_comuna IS NOT NULL
), marked AS (
    SELECT *,
           received_at > lag(received_at) OVER (PARTITION BY cut_comuna ORDER BY received_at)
               + INTERVAL 30 MINUTE AS opens
    FROM versions
), numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY cut_comuna ORDER BY received_at) AS session_no FROM marked
)
SELECT cut_comuna, min(received_at) AS first_at, max(received_at) AS last_at,
       count(*) AS n_rows, count(*) - count(toneladas) AS n_no_amount
FROM numbered
GROUP BY cut_comuna, session_no
