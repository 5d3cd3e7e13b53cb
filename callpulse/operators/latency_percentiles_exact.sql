-- Exact latency percentiles 50, 90, 95 and 99 per day and API at rank floor((q n + 50) / 100).
WITH counted AS (
  SELECT ts_to_date_gmt AS ts_to_date, serverorgid, endpoint, httpmethod,
         CAST(round(processtimespan) AS BIGINT) AS latency
  FROM reports_clients
  WHERE (role = 'CLIENT' OR (role = 'SERVER' AND status = 'UNPAIRED'))
    AND status IS NOT NULL AND status <> 'PAIRED_INCONSISTENT'
    AND statuscode IS NOT NULL AND statuscode NOT IN ('429', '529')
    AND processtimespan > 0
    AND ts_to_date_gmt IS NOT NULL
),
ranked AS (
  SELECT *,
         row_number() OVER (PARTITION BY ts_to_date, serverorgid, endpoint, httpmethod ORDER BY latency) AS rn,
         count(*) OVER (PARTITION BY ts_to_date, serverorgid, endpoint, httpmethod) AS total
  FROM counted
),
qs AS (SELECT * FROM (VALUES (50), (90), (95), (99)) AS t(q))
SELECT ts_to_date, serverorgid, endpoint, httpmethod, q / 100.0 AS p, total AS qtd, rn AS k, latency
FROM ranked JOIN qs ON rn = least(greatest((q * total + 50) // 100, 1), total)
