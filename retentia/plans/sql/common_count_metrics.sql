-- Weekly 28-day counts of the types above 0.05 events per account and month.
WITH grid AS (
    SELECT UNNEST(generate_series(TIMESTAMP '2020-01-01', TIMESTAMP '2023-12-31', INTERVAL 7 DAY)) AS metric_time
), ev AS (
    SELECT l.account_id, l.event_time, t.event_type_name FROM action_log l
    JOIN action_types t ON t.event_type_id = l.event_type_id
    WHERE t.event_type_name IN (
        SELECT t2.event_type_name
        FROM action_log l2 JOIN action_types t2 ON t2.event_type_id = l2.event_type_id
        WHERE l2.event_time BETWEEN TIMESTAMP '2020-01-01' AND TIMESTAMP '2023-12-31'
        GROUP BY t2.event_type_name
        HAVING (COUNT(*)::DOUBLE / (SELECT COUNT(DISTINCT account_id) FROM action_log
                                     WHERE event_time BETWEEN TIMESTAMP '2020-01-01' AND TIMESTAMP '2023-12-31'))
               / (1460::DOUBLE / 28) > 0.05
    )
)
SELECT ev.account_id, g.metric_time, 'count_' || ev.event_type_name AS metric_name, COUNT(*)::DOUBLE AS metric_value
FROM grid g JOIN ev ON ev.event_time >= g.metric_time - INTERVAL 28 DAY AND ev.event_time < g.metric_time
GROUP BY ev.account_id, g.metric_time, ev.event_type_name
