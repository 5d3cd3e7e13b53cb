-- One report per call: CLIENT reports, UNPAIRED SERVER reports and all open data.
WITH u AS (
  SELECT 'clients' AS family, serverorgid, clientorgid, orgid, role, status, endpoint, httpmethod, statuscode,
         processtimespan, ts, arrived_at, ts_to_date_gmt, CAST(NULL AS DATE) AS ts_to_date
  FROM reports_clients
  UNION ALL
  SELECT 'payments', serverorgid, clientorgid, orgid, role, status, endpoint, httpmethod, statuscode,
         processtimespan, ts, arrived_at, ts_to_date_gmt, CAST(NULL AS DATE)
  FROM reports_payments
  UNION ALL
  SELECT 'security', serverorgid, clientorgid, orgid, role, status, endpoint, httpmethod, statuscode,
         processtimespan, ts, arrived_at, ts_to_date_gmt, CAST(NULL AS DATE)
  FROM reports_security
  UNION ALL
  SELECT 'opendata', organisationid, CAST(NULL AS VARCHAR), CAST(NULL AS VARCHAR), CAST(NULL AS VARCHAR),
         status, endpoint, httpmethod, statuscode, processtimespan, CAST(NULL AS TIMESTAMP),
         CAST(NULL AS TIMESTAMP), ts_to_date_gmt, ts_to_date
  FROM reports_opendata
)
SELECT * FROM u
WHERE family = 'opendata' OR role = 'CLIENT' OR (role = 'SERVER' AND status = 'UNPAIRED')
