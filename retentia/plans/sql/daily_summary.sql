-- Summary of the zero-filled 'login' series.
WITH days AS (
    SELECT UNNEST(generate_series(TIMESTAMP '2020-01-01', TIMESTAMP '2023-12-31', INTERVAL 1 DAY)) AS event_date
), daily AS (
    SELECT d.event_date,
           (SELECT COUNT(*) FROM action_log l JOIN action_types t ON t.event_type_id = l.event_type_id
            WHERE t.event_type_name = 'login'
              AND l.event_time >= d.event_date AND l.event_time < d.event_date + INTERVAL 1 DAY) AS n_event
    FROM days d
)
SELECT MIN(event_date) AS first_day, MAX(event_date) AS last_day, COUNT(*) AS n_days,
       COUNT(*) FILTER (WHERE n_event > 0) AS n_nonzero_days,
       COUNT(*) FILTER (WHERE n_event = 0) AS n_zero_days,
       AVG(n_event) AS mean_per_day,
       quantile_cont(n_event, 0.5) AS median_per_day,
       MAX(n_event) AS max_per_day, MIN(n_event) AS min_per_day FROM daily
