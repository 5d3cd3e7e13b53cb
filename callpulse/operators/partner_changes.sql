-- Partners kept, won and lost between the first and the last three weeks (customer data).
WITH calls AS (
  SELECT * FROM reports_clients
  WHERE (role = 'CLIENT' OR (role = 'SERVER' AND status = 'UNPAIRED')) AND serverorgid <> clientorgid
),
partners AS (
  SELECT serverorgid AS orgid, 'SERVER' AS side, clientorgid AS partner, ts_to_date_gmt AS day FROM calls
  UNION ALL SELECT clientorgid, 'CLIENT', serverorgid, ts_to_date_gmt FROM calls
),
old AS (SELECT DISTINCT orgid, side, partner FROM partners WHERE day BETWEEN DATE '2026-03-01' AND DATE '2026-03-21'),
new AS (SELECT DISTINCT orgid, side, partner FROM partners WHERE day BETWEEN DATE '2026-03-22' AND DATE '2026-04-11')
SELECT coalesce(old.orgid, new.orgid) AS orgid, coalesce(old.side, new.side) AS side,
       count(*) FILTER (WHERE old.orgid IS NOT NULL AND new.orgid IS NOT NULL) AS kept,
       count(*) FILTER (WHERE old.orgid IS NULL) AS won, count(*) FILTER (WHERE new.orgid IS NULL) AS lost
FROM old FULL JOIN new ON old.orgid = new.orgid AND old.side = new.side AND old.partner = new.partner
GROUP BY 1, 2
