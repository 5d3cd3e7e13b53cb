-- Distinct reports stored two, three or more times, per family.
WITH copies AS (
  SELECT 'clients' AS family, count(*) AS copies FROM reports_clients
    GROUP BY serverorgid, clientorgid, orgid, role, status, endpoint, httpmethod, statuscode,
             processtimespan, ts, arrived_at, ts_to_date_gmt
  UNION ALL SELECT 'payments', count(*) FROM reports_payments
    GROUP BY serverorgid, clientorgid, orgid, role, status, endpoint, httpmethod, statuscode,
             processtimespan, ts, arrived_at, ts_to_date_gmt
  UNION ALL SELECT 'security', count(*) FROM reports_security
    GROUP BY serverorgid, clientorgid, orgid, role, status, endpoint, httpmethod, statuscode,
             processtimespan, ts, arrived_at, ts_to_date_gmt
  UNION ALL SELECT 'opendata', count(*) FROM reports_opendata
    GROUP BY organisationid, status, endpoint, httpmethod, statuscode, processtimespan, ts_to_date_gmt, ts_to_date
)
SELECT family, copies, count(*) AS distinct_rows, count(*) * (copies - 1) AS extra_rows
FROM copies
WHERE copies >= 2
GROUP BY family, copies
