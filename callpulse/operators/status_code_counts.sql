-- Calls per family, day, institution pair, API and HTTP status code.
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
)
SELECT family, day AS ts_to_date_gmt, serverorgid, clientorgid, endpoint, httpmethod, statuscode,
       count(*) AS status_count
FROM calls
WHERE day IS NOT NULL
GROUP BY family, day, serverorgid, clientorgid, endpoint, httpmethod, statuscode
