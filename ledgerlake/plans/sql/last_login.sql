SELECT max(user_id) AS user_id, max(event_timestamp) AS last_login
FROM silver_event
WHERE user_id = 'cc0d212c8cdd22fb2a8fea25c9d46e75' AND event_name = 'login'
