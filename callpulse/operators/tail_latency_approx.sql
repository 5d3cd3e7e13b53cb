-- Open-data tail latency per day and API: the rounded latency at the nearest rank ceil(0.95 n).
WITH counted AS (
  SELECT ts_to_date_gmt AS ts_to_date, organisationid AS serverorgid, endpoint, httpmethod,
         CAST(round(processtimespan) AS BIGINT) AS latency
  FROM reports_opendata
  WHERE status IS NOT NULL AND status <> 'PAIRED_INCONSISTENT'
    AND statuscode IS NOT NULL AND statuscode NOT IN ('423', '429', '529')
    AND processtimespan > 0
    AND ts_to_date_gmt IS NOT NULL
),
ranked AS (
  SELECT *,
         row_number() OVER (PARTITION BY ts_to_date, serverorgid, endpoint, httpmethod ORDER BY latency) AS rn,
         count(*) OVER (PARTITION BY ts_to_date, serverorgid, endpoint, httpmethod) AS total
  FROM counted
)
SELECT ts_to_date, serverorgid, endpoint, httpmethod, total AS requests_count, CAST(latency AS INTEGER) AS p95_ms
FROM ranked
WHERE rn = least(greatest((95 * total + 99) // 100, 1), total)
