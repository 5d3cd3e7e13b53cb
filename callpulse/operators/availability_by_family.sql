-- Daily availability per server and API, each two-sided family on its own.
WITH calls AS (
  SELECT 'clients' AS family, * FROM reports_clients
  UNION ALL SELECT 'payments', * FROM reports_payments
  UNION ALL SELECT 'security', * FROM reports_security
),
counted AS (
  SELECT * FROM calls
  WHERE (role = 'CLIENT' OR (role = 'SERVER' AND status = 'UNPAIRED'))
    AND status IS NOT NULL AND status <> 'PAIRED_INCONSISTENT'
    AND (statuscode LIKE '2%' OR statuscode LIKE '5%' OR statuscode IN ('408', '422'))
    AND ts_to_date_gmt IS NOT NULL
),
minutes AS (
  SELECT family, serverorgid, endpoint, httpmethod, ts_to_date_gmt AS ts_to_date, date_trunc('minute', ts) AS m,
         count(*) FILTER (WHERE statuscode LIKE '2%' OR statuscode = '422') AS ok, count(*) AS n
  FROM counted
  GROUP BY family, serverorgid, endpoint, httpmethod, ts_to_date_gmt, date_trunc('minute', ts)
)
SELECT family, serverorgid, endpoint, httpmethod, ts_to_date,
       count(*) FILTER (WHERE CAST(ok AS DOUBLE) / n >= 0.95) AS minutes_disponible,
       count(*) AS total_minutes,
       CAST(sum(n) AS BIGINT) AS volume,
       CAST(count(*) FILTER (WHERE CAST(ok AS DOUBLE) / n >= 0.95) AS DOUBLE) / count(*) AS disp_dia
FROM minutes
GROUP BY family, serverorgid, endpoint, httpmethod, ts_to_date
