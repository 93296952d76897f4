-- Weekly 28-day counts of every dictionary type, named count_<type>.
WITH grid AS (
    SELECT UNNEST(generate_series(TIMESTAMP '2020-01-01', TIMESTAMP '2023-12-31', INTERVAL 7 DAY)) AS metric_time
), ev AS (
    SELECT l.account_id, l.event_time, t.event_type_name FROM action_log l
    JOIN action_types t ON t.event_type_id = l.event_type_id
    
)
SELECT ev.account_id, g.metric_time, 'count_' || ev.event_type_name AS metric_name, COUNT(*)::DOUBLE AS metric_value
FROM grid g JOIN ev ON ev.event_time >= g.metric_time - INTERVAL 28 DAY AND ev.event_time < g.metric_time
GROUP BY ev.account_id, g.metric_time, ev.event_type_name
