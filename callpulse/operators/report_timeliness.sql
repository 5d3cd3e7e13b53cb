-- Customer-data and payment reports on GMT-3 time, flagged against the 08:00-next-day and 7-day deadlines.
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
SELECT * FROM timeliness
