-- Periods in which exactly the same two or more institutions were down (two-sided families).
WITH calls AS (
  SELECT 'clients' AS family, * FROM reports_clients
  UNION ALL SELECT 'payments', * FROM reports_payments
  UNION ALL SELECT 'security', * FROM reports_security
),
minutes AS (
  SELECT family, serverorgid, endpoint, httpmethod, date_trunc('minute', ts) AS m,
         count(*) FILTER (WHERE statuscode LIKE '2%' OR statuscode = '422') AS ok, count(*) AS n
  FROM calls
  WHERE (role = 'CLIENT' OR (role = 'SERVER' AND status = 'UNPAIRED'))
    AND status IS NOT NULL AND status <> 'PAIRED_INCONSISTENT'
    AND (statuscode LIKE '2%' OR statuscode LIKE '5%' OR statuscode IN ('408', '422'))
    AND ts_to_date_gmt IS NOT NULL AND ts IS NOT NULL
  GROUP BY family, serverorgid, endpoint, httpmethod, date_trunc('minute', ts)
),
down AS (
  SELECT m, list_sort(list(DISTINCT serverorgid)) AS institutions
  FROM minutes
  WHERE CAST(ok AS DOUBLE) / n < 0.95 AND serverorgid IS NOT NULL
  GROUP BY m
  HAVING count(DISTINCT serverorgid) > 1
),
marked AS (
  SELECT *, CASE WHEN lag(m) OVER (ORDER BY m) = m - INTERVAL 1 MINUTE
                  AND lag(institutions) OVER (ORDER BY m) = institutions THEN 0 ELSE 1 END AS begins
  FROM down
),
periods AS (SELECT *, sum(begins) OVER (ORDER BY m) AS period FROM marked)
SELECT min(m) AS period_start, max(m) AS period_end, count(*) AS minutes,
       CAST(len(any_value(institutions)) AS BIGINT) AS institution_count, any_value(institutions) AS institutions
FROM periods
GROUP BY period
