-- Days on which an API's failures piled up beyond twice its usual share, from a cumulative sum per API.
WITH RECURSIVE calls AS (
  SELECT 'clients' AS family, serverorgid, endpoint, httpmethod, statuscode, ts_to_date_gmt AS day, role, status FROM reports_clients
  UNION ALL SELECT 'payments', serverorgid, endpoint, httpmethod, statuscode, ts_to_date_gmt, role, status FROM reports_payments
  UNION ALL SELECT 'security', serverorgid, endpoint, httpmethod, statuscode, ts_to_date_gmt, role, status FROM reports_security
  UNION ALL SELECT 'opendata', organisationid, endpoint, httpmethod, statuscode, ts_to_date, 'CLIENT', status FROM reports_opendata
),
days AS (
  SELECT family, serverorgid, endpoint, httpmethod, day,
         count(*) FILTER (WHERE statuscode LIKE '5%' OR statuscode = '408') AS failures, count(*) AS calls
  FROM calls
  WHERE (role = 'CLIENT' OR (role = 'SERVER' AND status = 'UNPAIRED')) AND day IS NOT NULL
    AND (statuscode LIKE '5%' OR statuscode LIKE '2%' OR statuscode IN ('408', '422'))
  GROUP BY ALL
),
numbered AS (
  SELECT *, dense_rank() OVER (ORDER BY family, serverorgid, endpoint, httpmethod) AS api,
         row_number() OVER (PARTITION BY family, serverorgid, endpoint, httpmethod ORDER BY day) AS k,
         CAST(sum(failures) OVER w AS BIGINT) AS f, CAST(sum(calls) OVER w AS BIGINT) AS c
  FROM days
  WINDOW w AS (PARTITION BY family, serverorgid, endpoint, httpmethod)
),
-- The excess, multiplied by the API's calls so that it stays whole.
folded AS (
  SELECT api, k, greatest(0, failures * c - 2 * f * calls) AS excess, 0 AS run FROM numbered WHERE k = 1
  UNION ALL
  SELECT n.api, n.k, greatest(0, p.excess + n.failures * n.c - 2 * n.f * n.calls),
         CASE WHEN p.excess = 0 THEN p.run + 1 ELSE p.run END
  FROM folded p JOIN numbered n ON n.api = p.api AND n.k = p.k + 1
),
peaks AS (SELECT api, run, min(k) AS first, max(excess) AS peak, arg_max(k, (excess, -k)) AS last FROM folded WHERE excess > 0 GROUP BY api, run)
SELECT family, serverorgid, endpoint, httpmethod, min(day) AS shift_start, max(day) AS shift_end,
       CAST(sum(calls) AS BIGINT) AS calls, CAST(sum(failures) AS BIGINT) AS failures,
       CAST(sum(failures) AS DOUBLE) / sum(calls) AS shift_share, CAST(f AS DOUBLE) / c AS usual_share
FROM peaks p JOIN numbered n ON n.api = p.api AND n.k BETWEEN p.first AND p.last
WHERE peak >= 5 * c
GROUP BY family, serverorgid, endpoint, httpmethod, run, f, c
