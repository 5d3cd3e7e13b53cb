-- Own reports per reporter and day, and how many met each deadline.
WITH reports AS (
  SELECT 'clients' AS family, * FROM reports_clients
  UNION ALL SELECT 'payments', * FROM reports_payments
),
timeliness AS (
  SELECT family, ts_to_date_gmt AS ts_to_date, serverorgid, clientorgid, role, endpoint, httpmethod, status,
         arrived_at - INTERVAL 3 HOUR AS arrived_at, ts - INTERVAL 3 HOUR AS ts,
         CASE WHEN arrived_at - INTERVAL 3 HOUR
                   <= CAST(ts_to_date_gmt AS TIMESTAMP) + INTERVAL 1 DAY + INTERVAL 8 HOUR
              THEN 1 ELSE 0 END AS eight_hour,
         CASE WHEN arrived_at - INTERVAL 3 HOUR <= ts - INTERVAL 3 HOUR + INTERVAL 7 DAY
              THEN 1 ELSE 0 END AS seven_days
  FROM reports
  WHERE ts_to_date_gmt IS NOT NULL
)
SELECT ts_to_date, CASE WHEN role = 'CLIENT' THEN clientorgid ELSE serverorgid END AS orgid,
       count(*) AS reports, CAST(sum(eight_hour) AS BIGINT) AS on_time_8h,
       CAST(sum(seven_days) AS BIGINT) AS on_time_7d,
       count(*) FILTER (WHERE arrived_at IS NULL) AS no_arrival,
       CAST(sum(eight_hour) AS DOUBLE) / count(*) AS share_8h,
       CAST(sum(seven_days) AS DOUBLE) / count(*) AS share_7d
FROM timeliness
GROUP BY ALL
