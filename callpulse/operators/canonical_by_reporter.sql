-- Customer-data reports chosen by the reporter id instead of the role.
SELECT * FROM reports_clients
WHERE clientorgid = orgid OR (serverorgid = orgid AND status = 'UNPAIRED')
