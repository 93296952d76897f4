-- Distinct accounts with any event from 2020-01-01 00:00 to 2023-12-31 00:00, both included.
SELECT COUNT(DISTINCT account_id) AS n_account
FROM action_log
WHERE event_time BETWEEN TIMESTAMP '2020-01-01 00:00:00' AND TIMESTAMP '2023-12-31 00:00:00'
