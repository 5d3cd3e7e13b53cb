-- Runs of hours without a call to an institution in which at least 20 were usual (two-sided families).
WITH calls AS (
  SELECT serverorgid, date_trunc('hour', ts) AS h, role, status FROM reports_clients
  UNION ALL SELECT serverorgid, date_trunc('hour', ts), role, status FROM reports_payments
  UNION ALL SELECT serverorgid, date_trunc('hour', ts), role, status FROM reports_security
),
busy AS (
  SELECT serverorgid, h, count(*) AS n FROM calls
  WHERE (role = 'CLIENT' OR (role = 'SERVER' AND status = 'UNPAIRED')) AND serverorgid IS NOT NULL AND h IS NOT NULL
  GROUP BY serverorgid, h
),
observed AS (
  SELECT serverorgid, unnest(range(min(h), max(h) + INTERVAL 1 HOUR, INTERVAL 1 HOUR)) AS h FROM busy GROUP BY serverorgid
),
hours AS (
  SELECT o.serverorgid, o.h, coalesce(n, 0) AS n,
         avg(coalesce(n, 0)) OVER (PARTITION BY o.serverorgid, hour(o.h)) AS usual,
         count(n) OVER (PARTITION BY o.serverorgid ORDER BY o.h) AS run
  FROM observed o LEFT JOIN busy b ON b.serverorgid = o.serverorgid AND b.h = o.h
)
SELECT serverorgid, min(h) AS silent_from, max(h) AS silent_to, count(*) AS hours, sum(usual) AS expected
FROM hours WHERE n = 0
GROUP BY serverorgid, run
HAVING sum(usual) >= 20
