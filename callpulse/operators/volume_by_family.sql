-- Daily calls served and made per institution and API, each two-sided family on its own.
WITH calls AS (
  SELECT 'clients' AS family, * FROM reports_clients
  UNION ALL SELECT 'payments', * FROM reports_payments
  UNION ALL SELECT 'security', * FROM reports_security
),
kept AS (
  SELECT * FROM calls
  WHERE (role = 'CLIENT' OR (role = 'SERVER' AND status = 'UNPAIRED')) AND ts_to_date_gmt IS NOT NULL
),
sides AS (
  SELECT family, serverorgid AS orgid, endpoint, httpmethod, ts_to_date_gmt AS ts_to_date, 1 AS vs, 0 AS vc FROM kept
  UNION ALL
  SELECT family, clientorgid, endpoint, httpmethod, ts_to_date_gmt, 0, 1 FROM kept
)
SELECT family, orgid, endpoint, httpmethod, ts_to_date,
       CAST(sum(vs) AS BIGINT) AS volume_as_server,
       CAST(sum(vc) AS BIGINT) AS volume_as_client,
       CAST(sum(vs + vc) AS BIGINT) AS volume_total
FROM sides
GROUP BY family, orgid, endpoint, httpmethod, ts_to_date
