-- Zero-filled daily count of 'login' from 2020-01-01 to 2023-12-31, the whole end day included.
WITH days AS (
    SELECT UNNEST(generate_series(TIMESTAMP '2020-01-01', TIMESTAMP '2023-12-31', INTERVAL 1 DAY)) AS event_date
), daily AS (
    SELECT d.event_date,
           (SELECT COUNT(*) FROM action_log l JOIN action_types t ON t.event_type_id = l.event_type_id
            WHERE t.event_type_name = 'login'
              AND l.event_time >= d.event_date AND l.event_time < d.event_date + INTERVAL 1 DAY) AS n_event
    FROM days d
)
SELECT event_date, n_event FROM daily
