-- Daily open-data calls served per institution and API; nobody is a client.
SELECT organisationid AS orgid, endpoint, httpmethod, ts_to_date_gmt AS ts_to_date,
       count(*) AS volume_as_server, CAST(0 AS INTEGER) AS volume_as_client
FROM reports_opendata
WHERE ts_to_date_gmt IS NOT NULL
GROUP BY organisationid, endpoint, httpmethod, ts_to_date_gmt
