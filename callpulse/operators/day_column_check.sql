-- Stored reporting day against the call time's GMT-3 date (two-sided) or ts_to_date (open data).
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
marked AS (
  SELECT family, ts_to_date_gmt,
         CASE WHEN family = 'opendata' THEN ts_to_date ELSE CAST(ts - INTERVAL 3 HOUR AS DATE) END AS other
  FROM u
)
SELECT family, ts_to_date_gmt, count(*) AS rows,
       count(*) FILTER (WHERE other = ts_to_date_gmt) AS agree,
       count(*) FILTER (WHERE other = ts_to_date_gmt + INTERVAL 1 DAY) AS next_day,
       count(*) FILTER (WHERE other <> ts_to_date_gmt AND other <> ts_to_date_gmt + INTERVAL 1 DAY) AS differ,
       count(*) FILTER (WHERE other IS NULL OR ts_to_date_gmt IS NULL) AS unknown
FROM marked
GROUP BY family, ts_to_date_gmt
