-- Notifications delivered more than once.
SELECT arg_min(event_id, (received_at, event_id)) AS first_event_id, count(*) AS n_deliveries,
       min(received_at) AS first_received_at, max(received_at) AS last_received_at
FROM object_events GROUP BY body HAVING count(*) >= 2
