-- Availability per server and API over the whole range, weighted by active minutes.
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
),
daily AS (
  SELECT serverorgid, endpoint, httpmethod, ts_to_date,
         count(*) FILTER (WHERE sucess / total_requests >= 0.95) AS up, count(*) AS mins,
         sum(total_requests) AS vol
  FROM minutes
  GROUP BY serverorgid, endpoint, httpmethod, ts_to_date
)
SELECT serverorgid, endpoint, httpmethod, count(*) AS days,
       CAST(sum(up) AS BIGINT) AS minutes_disponible, CAST(sum(mins) AS BIGINT) AS total_minutes,
       CAST(sum(vol) AS BIGINT) AS volume, CAST(sum(up) AS DOUBLE) / sum(mins) AS disp_period
FROM daily
GROUP BY serverorgid, endpoint, httpmethod
