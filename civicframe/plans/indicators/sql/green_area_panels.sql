WITH figures AS (
    SELECT *, CAST(CAST(CAST(valor AS VARCHAR) AS DECIMAL(38, 10)) AS VARCHAR) AS digits
    FROM {{indicator_current}}
    WHERE variable_id IN (4037, 4039, 512) AND anio BETWEEN 2019 AND 2022
)
SELECT variable_id, cut_comuna, comuna, anio, valor,
       coalesce(replace(rtrim(rtrim(digits, '0'), '.'), '.', ','), 'NA') AS valor_text
FROM figures
