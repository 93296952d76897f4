-- Named metric rows at the latest time of the active accounts.
WITH latest AS (SELECT MAX(metric_time) AS t FROM metric_values),
active AS (
    SELECT DISTINCT account_id FROM action_log, latest WHERE event_time >= latest.t - INTERVAL 90 DAY
), long AS (
    SELECT v.account_id, v.metric_time, n.metric_name, v.metric_value::DOUBLE AS metric_value
    FROM metric_values v JOIN metric_names n ON n.metric_name_id = v.metric_name_id, latest
    WHERE v.metric_time = latest.t AND v.account_id IN (SELECT account_id FROM active)
)
SELECT * FROM long
