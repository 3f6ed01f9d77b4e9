SELECT fetch_id, cut_comuna, anio, fetched_at, strlen(html) AS n_bytes, sha256(html) AS digest
FROM crime_reports
