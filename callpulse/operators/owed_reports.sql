-- Reports that institutions still owe: one end reported a call, and no report of the other end fits it.
WITH reports AS (
  SELECT DISTINCT 'clients' AS family, * FROM reports_clients WHERE status = 'UNPAIRED'
  UNION ALL SELECT DISTINCT 'payments', * FROM reports_payments WHERE status = 'UNPAIRED'
)
SELECT family, CASE WHEN role = 'SERVER' THEN clientorgid ELSE serverorgid END AS orgid,
       CASE WHEN role = 'SERVER' THEN serverorgid ELSE clientorgid END AS counterpart_id, endpoint, httpmethod, ts,
       ts + INTERVAL 7 DAY AS deadline, TIMESTAMP '2026-04-12 03:00:00' <= ts + INTERVAL 7 DAY AS in_time
FROM reports r
WHERE CASE WHEN role = 'SERVER' THEN clientorgid ELSE serverorgid END IS NOT NULL
  AND NOT EXISTS (
    SELECT 1 FROM reports o
    WHERE o.family = r.family AND o.serverorgid = r.serverorgid AND o.clientorgid = r.clientorgid AND o.endpoint = r.endpoint
      AND o.httpmethod = r.httpmethod AND (o.role, r.role) IN (('CLIENT', 'SERVER'), ('SERVER', 'CLIENT'))
      AND o.ts BETWEEN r.ts - INTERVAL 1 SECOND AND r.ts + INTERVAL 1 SECOND)
