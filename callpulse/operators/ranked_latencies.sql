-- Every counted call's rounded latency with its ascending position and its group's size.
WITH counted AS (
  SELECT ts_to_date_gmt AS ts_to_date, serverorgid, endpoint, httpmethod,
         CAST(round(processtimespan) AS BIGINT) AS latency
  FROM reports_clients
  WHERE (role = 'CLIENT' OR (role = 'SERVER' AND status = 'UNPAIRED'))
    AND status IS NOT NULL AND status <> 'PAIRED_INCONSISTENT'
    AND statuscode IS NOT NULL AND statuscode NOT IN ('429', '529')
    AND processtimespan > 0
    AND ts_to_date_gmt IS NOT NULL
),
ranked AS (
  SELECT *,
         row_number() OVER (PARTITION BY ts_to_date, serverorgid, endpoint, httpmethod ORDER BY latency) AS rn,
         count(*) OVER (PARTITION BY ts_to_date, serverorgid, endpoint, httpmethod) AS total
  FROM counted
)
SELECT ts_to_date, serverorgid, endpoint, httpmethod, latency AS processtimespan, rn, total FROM ranked
