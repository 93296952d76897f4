-- Accounts with an event at or after the latest metric time minus 90 days.
WITH latest AS (SELECT MAX(metric_time) AS t FROM metric_values),
active AS (
    SELECT DISTINCT account_id FROM action_log, latest WHERE event_time >= latest.t - INTERVAL 90 DAY
)
SELECT account_id FROM active
