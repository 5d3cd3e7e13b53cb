-- Share of each day's final reports that had arrived by 2026-04-11, by the chain-ladder method.
WITH seen AS (
  SELECT ts_to_date_gmt AS day, greatest(CAST(arrived_at - INTERVAL 3 HOUR AS DATE) - ts_to_date_gmt, 0) AS delay
  FROM (SELECT ts_to_date_gmt, arrived_at FROM reports_clients UNION ALL SELECT ts_to_date_gmt, arrived_at FROM reports_payments)
  WHERE ts_to_date_gmt BETWEEN DATE '2026-03-01' AND DATE '2026-04-11' AND CAST(arrived_at - INTERVAL 3 HOUR AS DATE) <= DATE '2026-04-11'
),
cells AS (SELECT day, delay, count(*) AS n FROM seen GROUP BY day, delay),
growth AS (
  SELECT k, CASE WHEN sum(n) FILTER (WHERE delay <= k) > 0
                 THEN CAST(sum(n) FILTER (WHERE delay <= k + 1) AS DOUBLE) / sum(n) FILTER (WHERE delay <= k) ELSE 1 END AS g
  FROM range(DATE '2026-04-11' - DATE '2026-03-01') ks(k) JOIN cells ON day <= DATE '2026-04-11' - CAST(k AS INTEGER) - 1
  GROUP BY k
),
days AS (SELECT day AS ts_to_date, CAST(DATE '2026-04-11' - day AS INTEGER) AS age, CAST(sum(n) AS BIGINT) AS reports_seen FROM cells GROUP BY day)
SELECT ts_to_date, age, reports_seen, 1 / coalesce(product(g), 1) AS share_arrived, reports_seen * coalesce(product(g), 1) AS reports_expected
FROM days LEFT JOIN growth ON k >= age
GROUP BY ts_to_date, age, reports_seen
