-- Successful and total valid calls per server, API, reporting day and minute (customer data).
WITH counted AS (
  SELECT * FROM reports_clients
  WHERE (role = 'CLIENT' OR (role = 'SERVER' AND status = 'UNPAIRED'))
    AND status IS NOT NULL AND status <> 'PAIRED_INCONSISTENT'
    AND (statuscode LIKE '2%' OR statuscode LIKE '5%' OR statuscode IN ('408', '422'))
    AND ts_to_date_gmt IS NOT NULL
),
minutes AS (
  SELECT serverorgid, endpoint, httpmethod, ts_to_date_gmt AS ts_to_date,
         strftime(ts, '%Y-%m-%d %H:%M:00') AS minute_ts,
         CAST(count(*) FILTER (WHERE statuscode LIKE '2%' OR statuscode = '422') AS DOUBLE) AS sucess,
         count(*) AS total_requests
  FROM counted
  GROUP BY serverorgid, endpoint, httpmethod, ts_to_date_gmt, strftime(ts, '%Y-%m-%d %H:%M:00')
)
SELECT * FROM minutes
