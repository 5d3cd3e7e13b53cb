-- NULL count of every stored column of every report table, with the table's row count.
SELECT 'reports_clients' AS table_name, column_name, rows, nulls
FROM (
  SELECT count(*) AS rows,
         count(*) FILTER (WHERE serverorgid IS NULL) AS serverorgid,
         count(*) FILTER (WHERE clientorgid IS NULL) AS clientorgid,
         count(*) FILTER (WHERE orgid IS NULL) AS orgid,
         count(*) FILTER (WHERE role IS NULL) AS role,
         count(*) FILTER (WHERE status IS NULL) AS status,
         count(*) FILTER (WHERE endpoint IS NULL) AS endpoint,
         count(*) FILTER (WHERE httpmethod IS NULL) AS httpmethod,
         count(*) FILTER (WHERE statuscode IS NULL) AS statuscode,
         count(*) FILTER (WHERE processtimespan IS NULL) AS processtimespan,
         count(*) FILTER (WHERE ts IS NULL) AS ts,
         count(*) FILTER (WHERE arrived_at IS NULL) AS arrived_at,
         count(*) FILTER (WHERE ts_to_date_gmt IS NULL) AS ts_to_date_gmt
  FROM reports_clients
) UNPIVOT (nulls FOR column_name IN (serverorgid, clientorgid, orgid, role, status, endpoint, httpmethod, statuscode, processtimespan, ts, arrived_at, ts_to_date_gmt))
UNION ALL
SELECT 'reports_payments' AS table_name, column_name, rows, nulls
FROM (
  SELECT count(*) AS rows,
         count(*) FILTER (WHERE serverorgid IS NULL) AS serverorgid,
         count(*) FILTER (WHERE clientorgid IS NULL) AS clientorgid,
         count(*) FILTER (WHERE orgid IS NULL) AS orgid,
         count(*) FILTER (WHERE role IS NULL) AS role,
         count(*) FILTER (WHERE status IS NULL) AS status,
         count(*) FILTER (WHERE endpoint IS NULL) AS endpoint,
         count(*) FILTER (WHERE httpmethod IS NULL) AS httpmethod,
         count(*) FILTER (WHERE statuscode IS NULL) AS statuscode,
         count(*) FILTER (WHERE processtimespan IS NULL) AS processtimespan,
         count(*) FILTER (WHERE ts IS NULL) AS ts,
         count(*) FILTER (WHERE arrived_at IS NULL) AS arrived_at,
         count(*) FILTER (WHERE ts_to_date_gmt IS NULL) AS ts_to_date_gmt
  FROM reports_payments
) UNPIVOT (nulls FOR column_name IN (serverorgid, clientorgid, orgid, role, status, endpoint, httpmethod, statuscode, processtimespan, ts, arrived_at, ts_to_date_gmt))
UNION ALL
SELECT 'reports_security' AS table_name, column_name, rows, nulls
FROM (
  SELECT count(*) AS rows,
         count(*) FILTER (WHERE serverorgid IS NULL) AS serverorgid,
         count(*) FILTER (WHERE clientorgid IS NULL) AS clientorgid,
         count(*) FILTER (WHERE orgid IS NULL) AS orgid,
         count(*) FILTER (WHERE role IS NULL) AS role,
         count(*) FILTER (WHERE status IS NULL) AS status,
         count(*) FILTER (WHERE endpoint IS NULL) AS endpoint,
         count(*) FILTER (WHERE httpmethod IS NULL) AS httpmethod,
         count(*) FILTER (WHERE statuscode IS NULL) AS statuscode,
         count(*) FILTER (WHERE processtimespan IS NULL) AS processtimespan,
         count(*) FILTER (WHERE ts IS NULL) AS ts,
         count(*) FILTER (WHERE arrived_at IS NULL) AS arrived_at,
         count(*) FILTER (WHERE ts_to_date_gmt IS NULL) AS ts_to_date_gmt
  FROM reports_security
) UNPIVOT (nulls FOR column_name IN (serverorgid, clientorgid, orgid, role, status, endpoint, httpmethod, statuscode, processtimespan, ts, arrived_at, ts_to_date_gmt))
UNION ALL
SELECT 'reports_opendata' AS table_name, column_name, rows, nulls
FROM (
  SELECT count(*) AS rows,
         count(*) FILTER (WHERE organisationid IS NULL) AS organisationid,
         count(*) FILTER (WHERE status IS NULL) AS status,
         count(*) FILTER (WHERE endpoint IS NULL) AS endpoint,
         count(*) FILTER (WHERE httpmethod IS NULL) AS httpmethod,
         count(*) FILTER (WHERE statuscode IS NULL) AS statuscode,
         count(*) FILTER (WHERE processtimespan IS NULL) AS processtimespan,
         count(*) FILTER (WHERE ts_to_date_gmt IS NULL) AS ts_to_date_gmt,
         count(*) FILTER (WHERE ts_to_date IS NULL) AS ts_to_date
  FROM reports_opendata
) UNPIVOT (nulls FOR column_name IN (organisationid, status, endpoint, httpmethod, statuscode, processtimespan, ts_to_date_gmt, ts_to_date))
