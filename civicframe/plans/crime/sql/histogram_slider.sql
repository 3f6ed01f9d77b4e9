WITH counts AS (
    SELECT delito_n AS x, count(*) AS n FROM crime_history WHERE isfinite(delito_n) GROUP BY x
), scales AS (
    SELECT unnest(range(1, 51)) AS n_bins, lo, hi
    FROM (SELECT min(x) AS lo, max(x) AS hi FROM counts HAVING count(*) > 0)
), bins AS (
    SELECT *, (hi - lo) / n_bins AS width, unnest(range(1, if(lo = hi, 1, n_bins) + 1)) AS bin FROM scales
), placed AS (
    SELECT n_bins, x, n, count(*) AS bin
    FROM counts JOIN bins ON bins.bin = 1 OR x - (lo + (bins.bin - 1) * width) > 1e-7 * width
    GROUP BY n_bins, x, n
)
SELECT CAST(n_bins AS INT) AS n_bins, CAST(bin AS INT) AS bin,
       lo + (bin - 1) * width AS lower,
       if(bin = n_bins, hi, lo + bin * width) AS upper,
       CAST(coalesce(sum(n), 0) AS BIGINT) AS n
FROM bins LEFT JOIN placed USING (n_bins, bin)
GROUP BY 1, 2, 3, 4
