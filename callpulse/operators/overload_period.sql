-- Call-weighted 529 share per server over the whole range.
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
),
daily AS (
  SELECT serverorgid AS orgid, day,
         count(*) FILTER (WHERE statuscode = '529') AS v529, count(*) AS vt
  FROM counted GROUP BY serverorgid, day
)
SELECT orgid, count(*) AS days, CAST(sum(v529) AS BIGINT) AS volume_529, CAST(sum(vt) AS BIGINT) AS volume_total,
       CAST(sum(v529) AS DOUBLE) / sum(vt) AS percentual_529
FROM daily
GROUP BY orgid
ORDER BY orgid NULLS LAST
