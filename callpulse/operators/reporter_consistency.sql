-- Reports whose reporter id disagrees with the party named by their role, per family and day.
WITH u AS (
  SELECT 'clients' AS family, * FROM reports_clients
  UNION ALL SELECT 'payments', * FROM reports_payments
  UNION ALL SELECT 'security', * FROM reports_security
),
named AS (
  SELECT *, CASE WHEN role = 'CLIENT' THEN clientorgid WHEN role = 'SERVER' THEN serverorgid END AS party
  FROM u
)
SELECT family, ts_to_date_gmt, count(*) AS rows,
       count(*) FILTER (WHERE orgid = party) AS consistent,
       count(*) FILTER (WHERE orgid <> party) AS inconsistent,
       count(*) FILTER (WHERE party IS NULL OR orgid IS NULL) AS unknown,
       count(*) FILTER (WHERE clientorgid = serverorgid) AS self_calls
FROM named
GROUP BY family, ts_to_date_gmt
