-- Calls that one client goes on making to one API within 30 seconds of each other after a 529.
WITH calls AS (
  SELECT DISTINCT 'clients' AS family, * FROM reports_clients
  UNION ALL SELECT DISTINCT 'payments', * FROM reports_payments
  UNION ALL SELECT DISTINCT 'security', * FROM reports_security
),
counted AS (
  SELECT * FROM calls
  WHERE (role = 'CLIENT' OR (role = 'SERVER' AND status = 'UNPAIRED')) AND clientorgid IS NOT NULL AND ts IS NOT NULL
),
marked AS (
  SELECT *, CASE WHEN ts - lag(ts) OVER w < INTERVAL 30 SECOND THEN 0 ELSE 1 END AS begins
  FROM counted
  WINDOW w AS (PARTITION BY family, clientorgid, serverorgid, endpoint, httpmethod ORDER BY ts)
),
runs AS (
  SELECT *, sum(begins) OVER (PARTITION BY family, clientorgid, serverorgid, endpoint, httpmethod ORDER BY ts) AS run
  FROM marked
),
overloaded AS (
  SELECT *, min(CASE WHEN statuscode = '529' THEN ts END)
            OVER (PARTITION BY family, clientorgid, serverorgid, endpoint, httpmethod, run) AS overload_at
  FROM runs
)
SELECT family, clientorgid, serverorgid, endpoint, httpmethod, overload_at, max(ts) AS last_retry_at, count(*) AS retries,
       count(*) FILTER (WHERE statuscode = '529') AS retries_529,
       min(ts) FILTER (WHERE statuscode LIKE '2%' OR statuscode = '422') AS recovered_at
FROM overloaded
WHERE ts > overload_at
GROUP BY family, clientorgid, serverorgid, endpoint, httpmethod, run, overload_at
