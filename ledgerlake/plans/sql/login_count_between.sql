SELECT count(*) AS login_count
FROM silver_event
WHERE user_id = 'cc0d212c8cdd22fb2a8fea25c9d46e75' AND event_name = 'login'
  AND event_timestamp BETWEEN TIMESTAMP '2023-01-01 00:00:00' AND TIMESTAMP '2023-06-30 23:59:59.999999'
