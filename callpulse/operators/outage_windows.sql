-- Maximal runs of consecutive unavailable call minutes per server and API (customer data).
WITH counted AS (
  SELECT * FROM reports_clients
  WHERE (role = 'CLIENT' OR (role = 'SERVER' AND status = 'UNPAIRED'))
    AND status IS NOT NULL AND status <> 'PAIRED_INCONSISTENT'
    AND (statuscode LIKE '2%' OR statuscode LIKE '5%' OR statuscode IN ('408', '422'))
    AND ts_to_date_gmt IS NOT NULL AND ts IS NOT NULL
),
minutes AS (
  SELECT serverorgid, endpoint, httpmethod, date_trunc('minute', ts) AS m,
         count(*) FILTER (WHERE statuscode LIKE '2%' OR statuscode = '422') AS ok, count(*) AS n
  FROM counted
  GROUP BY serverorgid, endpoint, httpmethod, date_trunc('minute', ts)
),
down AS (
  SELECT *, CAST(epoch(m) / 60 AS BIGINT)
            - row_number() OVER (PARTITION BY serverorgid, endpoint, httpmethod ORDER BY m) AS island
  FROM minutes
  WHERE CAST(ok AS DOUBLE) / n < 0.95
)
SELECT serverorgid, endpoint, httpmethod, min(m) AS window_start, max(m) AS window_end,
       count(*) AS minutes, CAST(sum(n) AS BIGINT) AS calls, CAST(sum(ok) AS BIGINT) AS successes
FROM down
GROUP BY serverorgid, endpoint, httpmethod, island
