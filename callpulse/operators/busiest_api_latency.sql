-- Exact 95th-percentile latency per day for the customer-data API with the most counted calls.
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
busiest AS (
  SELECT serverorgid, endpoint, httpmethod FROM counted
  WHERE serverorgid IS NOT NULL AND endpoint IS NOT NULL AND httpmethod IS NOT NULL
  GROUP BY serverorgid, endpoint, httpmethod
  ORDER BY count(*) DESC, serverorgid, endpoint, httpmethod
  LIMIT 1
),
ranked AS (
  SELECT c.*,
         row_number() OVER (PARTITION BY ts_to_date ORDER BY latency) AS rn,
         count(*) OVER (PARTITION BY ts_to_date) AS total
  FROM counted c JOIN busiest b USING (serverorgid, endpoint, httpmethod)
)
SELECT ts_to_date, serverorgid, endpoint, httpmethod, total AS qtd,
       rn AS posicao_p95_nearest_rank, latency AS p95
FROM ranked
WHERE rn = least(greatest((19 * total + 10) // 20, 1), total)
ORDER BY ts_to_date
