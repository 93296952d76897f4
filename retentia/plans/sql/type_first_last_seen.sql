-- First and last time, events and accounts of each named type over the whole log.
SELECT t.event_type_name,
       MIN(l.event_time) AS first_event_time,
       MAX(l.event_time) AS last_event_time,
       COUNT(*) AS n_event,
       COUNT(DISTINCT l.account_id) AS n_account
FROM action_log l JOIN action_types t ON t.event_type_id = l.event_type_id
GROUP BY t.event_type_name
