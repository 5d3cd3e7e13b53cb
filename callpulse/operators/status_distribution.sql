-- Reports per family, reporting day, role and pairing status, with their share of the family's day.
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
),
counts AS (
  SELECT family, ts_to_date_gmt, role, status, count(*) AS reports FROM u GROUP BY ALL
)
SELECT *, CAST(reports AS DOUBLE) / sum(reports) OVER (PARTITION BY family, ts_to_date_gmt) AS share
FROM counts
