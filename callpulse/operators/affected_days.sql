-- Reporting days of the two-sided families with reports that have an arrival time (no earlier cutoff).
WITH u AS (
  SELECT 'clients' AS family, * FROM reports_clients
  UNION ALL SELECT 'payments', * FROM reports_payments
  UNION ALL SELECT 'security', * FROM reports_security
)
SELECT family, ts_to_date_gmt, count(*) AS new_reports, max(arrived_at) AS latest_arrival
FROM u
WHERE arrived_at IS NOT NULL
GROUP BY family, ts_to_date_gmt
