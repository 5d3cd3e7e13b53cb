-- 529 share per server and call minute over the two-sided families.
WITH calls AS (
  SELECT 'clients' AS family, serverorgid, clientorgid, role, status, endpoint, httpmethod, statuscode,
         ts, ts_to_date_gmt AS day FROM reports_clients
  WHERE role = 'CLIENT' OR (role = 'SERVER' AND status = 'UNPAIRED')
  UNION ALL
  SELECT 'payments', serverorgid, clientorgid, role, status, endpoint, httpmethod, statuscode,
         ts, ts_to_date_gmt FROM reports_payments
  WHERE role = 'CLIENT' OR (role = 'SERVER' AND status = 'UNPAIRED')
  UNION ALL
  SELECT 'security', serverorgid, clientorgid, role, status, endpoint, httpmethod, statuscode,
         ts, ts_to_date_gmt FROM reports_security
  WHERE role = 'CLIENT' OR (role = 'SERVER' AND status = 'UNPAIRED')
  UNION ALL
  SELECT 'opendata', organisationid, NULL, NULL, status, endpoint, httpmethod, statuscode,
         CAST(NULL AS TIMESTAMP), ts_to_date FROM reports_opendata
),
counted AS (
  SELECT * FROM calls
  WHERE day IS NOT NULL
    AND status IS NOT NULL AND status NOT IN ('PAIRED_INCONSISTENT', 'DISCARDED')
    AND (statuscode LIKE '2%' OR statuscode LIKE '5%' OR statuscode IN ('408', '422'))
)
SELECT serverorgid, date_trunc('minute', ts) AS minute_ts,
       count(*) FILTER (WHERE statuscode = '529') AS volume_529,
       count(*) AS volume_total,
       CAST(count(*) FILTER (WHERE statuscode = '529') AS DOUBLE) / count(*) AS percentual_529
FROM counted
WHERE family <> 'opendata'
GROUP BY serverorgid, date_trunc('minute', ts)
