-- 'login' events per account in the 28 days before each weekly date 2020-01-01 + 7k (range join).
WITH grid AS (
    SELECT UNNEST(generate_series(TIMESTAMP '2020-01-01', TIMESTAMP '2023-12-31', INTERVAL 7 DAY)) AS metric_time
), ev AS (
    SELECT l.account_id, l.event_time FROM action_log l
    JOIN action_types t ON t.event_type_id = l.event_type_id WHERE t.event_type_name = 'login'
)
SELECT ev.account_id, g.metric_time, 'count_login' AS metric_name, COUNT(*)::DOUBLE AS metric_value
FROM grid g JOIN ev ON ev.event_time >= g.metric_time - INTERVAL 28 DAY AND ev.event_time < g.metric_time
GROUP BY ev.account_id, g.metric_time
