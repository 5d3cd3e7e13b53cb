-- Two-sample Kolmogorov-Smirnov distance of each API's latencies from those of the day before.
WITH calls AS (
  SELECT serverorgid, endpoint, httpmethod, ts_to_date_gmt AS day, round(processtimespan) AS latency
  FROM reports_clients
  WHERE (role = 'CLIENT' OR (role = 'SERVER' AND status = 'UNPAIRED'))
    AND status IS NOT NULL AND status <> 'PAIRED_INCONSISTENT'
    AND statuscode IS NOT NULL AND statuscode NOT IN ('429', '529')
    AND processtimespan > 0 AND ts_to_date_gmt IS NOT NULL
),
days AS (SELECT serverorgid, endpoint, httpmethod, day, list(latency) AS latencies FROM calls GROUP BY ALL),
pairs AS (
  SELECT a.serverorgid, a.endpoint, a.httpmethod, a.day AS ts_to_date, b.latencies AS old, a.latencies AS new
  FROM days a JOIN days b
    ON a.serverorgid IS NOT DISTINCT FROM b.serverorgid AND a.endpoint IS NOT DISTINCT FROM b.endpoint
   AND a.httpmethod IS NOT DISTINCT FROM b.httpmethod AND a.day = b.day + 1
),
points AS (
  SELECT serverorgid, endpoint, httpmethod, ts_to_date, old, new, unnest(list_distinct(list_concat(old, new))) AS x
  FROM pairs
),
distances AS (
  SELECT serverorgid, endpoint, httpmethod, ts_to_date, len(old) AS calls_before, len(new) AS calls,
         max(abs(len(list_filter(new, lambda v: v <= x)) / len(new) - len(list_filter(old, lambda v: v <= x)) / len(old))) AS distance
  FROM points
  GROUP BY serverorgid, endpoint, httpmethod, ts_to_date, old, new
)
SELECT serverorgid, endpoint, httpmethod, ts_to_date, CAST(calls_before AS BIGINT) AS calls_before, CAST(calls AS BIGINT) AS calls,
       distance, distance > 1.358 * sqrt((calls + calls_before) / (calls * calls_before)) AS shifted
FROM distances
