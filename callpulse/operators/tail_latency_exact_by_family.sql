-- Exact 95th-percentile latency per day and API, each two-sided family on its own.
WITH calls AS (
  SELECT 'clients' AS family, * FROM reports_clients
  UNION ALL SELECT 'payments', * FROM reports_payments
  UNION ALL SELECT 'security', * FROM reports_security
),
counted AS (
  SELECT family, ts_to_date_gmt AS ts_to_date, serverorgid, endpoint, httpmethod,
         CAST(round(processtimespan) AS BIGINT) AS latency
  FROM calls
  WHERE (role = 'CLIENT' OR (role = 'SERVER' AND status = 'UNPAIRED'))
    AND status IS NOT NULL AND status <> 'PAIRED_INCONSISTENT'
    AND statuscode IS NOT NULL AND statuscode NOT IN ('429', '529')
    AND processtimespan > 0
    AND ts_to_date_gmt IS NOT NULL
),
ranked AS (
  SELECT *,
         row_number() OVER (PARTITION BY family, ts_to_date, serverorgid, endpoint, httpmethod ORDER BY latency) AS rn,
         count(*) OVER (PARTITION BY family, ts_to_date, serverorgid, endpoint, httpmethod) AS total
  FROM counted
)
SELECT family, ts_to_date, serverorgid, endpoint, httpmethod, total AS qtd,
       rn AS posicao_p95_nearest_rank, latency AS p95
FROM ranked
WHERE rn = least(greatest((19 * total + 10) // 20, 1), total)
