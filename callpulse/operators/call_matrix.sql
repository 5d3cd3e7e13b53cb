-- Total and valid calls per day between each serving and calling institution, over APIs.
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
per_api AS (
  SELECT day AS ts_to_date, serverorgid, clientorgid, endpoint, httpmethod,
         count(*) AS total_requisicoes,
         count(*) FILTER (WHERE statuscode LIKE '2%' OR statuscode LIKE '5%' OR statuscode IN ('408', '422'))
           AS requisicoes_validas
  FROM calls
  WHERE day IS NOT NULL
  GROUP BY day, serverorgid, clientorgid, endpoint, httpmethod
)
SELECT ts_to_date, serverorgid, clientorgid, count(*) AS apis,
       CAST(sum(total_requisicoes) AS BIGINT) AS total_requisicoes,
       CAST(sum(requisicoes_validas) AS BIGINT) AS requisicoes_validas
FROM per_api
GROUP BY ts_to_date, serverorgid, clientorgid
