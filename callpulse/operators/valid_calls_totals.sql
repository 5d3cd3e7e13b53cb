-- Total and valid calls with the institutions behind them: overall, and per day, server, client and API.
WITH calls AS (
  SELECT serverorgid, clientorgid, endpoint, httpmethod, statuscode, ts_to_date_gmt AS day FROM reports_clients
  WHERE role = 'CLIENT' OR (role = 'SERVER' AND status = 'UNPAIRED')
  UNION ALL
  SELECT serverorgid, clientorgid, endpoint, httpmethod, statuscode, ts_to_date_gmt FROM reports_payments
  WHERE role = 'CLIENT' OR (role = 'SERVER' AND status = 'UNPAIRED')
  UNION ALL
  SELECT serverorgid, clientorgid, endpoint, httpmethod, statuscode, ts_to_date_gmt FROM reports_security
  WHERE role = 'CLIENT' OR (role = 'SERVER' AND status = 'UNPAIRED')
  UNION ALL
  SELECT organisationid, NULL, endpoint, httpmethod, statuscode, ts_to_date FROM reports_opendata
),
counted AS (
  SELECT *, CASE WHEN statuscode LIKE '2%' OR statuscode LIKE '5%' OR statuscode IN ('408', '422') THEN 1 END AS valid
  FROM calls WHERE day IS NOT NULL
)
SELECT 'all' AS level, CAST(NULL AS DATE) AS ts_to_date, CAST(NULL AS VARCHAR) AS serverorgid, CAST(NULL AS VARCHAR) AS clientorgid,
       CAST(NULL AS VARCHAR) AS endpoint, CAST(NULL AS VARCHAR) AS httpmethod, count(*) AS total_requisicoes, count(valid) AS requisicoes_validas,
       count(DISTINCT serverorgid) AS servers, count(DISTINCT clientorgid) AS clients FROM counted
UNION ALL
SELECT 'day', day, NULL, NULL, NULL, NULL, count(*), count(valid), count(DISTINCT serverorgid), count(DISTINCT clientorgid)
FROM counted GROUP BY day
UNION ALL
SELECT 'server', day, serverorgid, NULL, NULL, NULL, count(*), count(valid), count(DISTINCT serverorgid), count(DISTINCT clientorgid)
FROM counted GROUP BY day, serverorgid
UNION ALL
SELECT 'client', day, NULL, clientorgid, NULL, NULL, count(*), count(valid), count(DISTINCT serverorgid), count(DISTINCT clientorgid)
FROM counted GROUP BY day, clientorgid
UNION ALL
SELECT 'api', day, NULL, NULL, endpoint, httpmethod, count(*), count(valid), count(DISTINCT serverorgid), count(DISTINCT clientorgid)
FROM counted GROUP BY day, endpoint, httpmethod
