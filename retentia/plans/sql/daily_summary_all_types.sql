-- Summary of every type's zero-filled series.
WITH days AS (
    SELECT UNNEST(generate_series(TIMESTAMP '2020-01-01', TIMESTAMP '2023-12-31', INTERVAL 1 DAY)) AS event_date
), names AS (
    SELECT DISTINCT event_type_name FROM action_types
), counts AS (
    SELECT t.event_type_name, date_trunc('day', l.event_time) AS event_date, COUNT(*) AS n_event
    FROM action_log l JOIN action_types t ON t.event_type_id = l.event_type_id
    WHERE l.event_time >= TIMESTAMP '2020-01-01' AND l.event_time < TIMESTAMP '2024-01-01'
    GROUP BY 1, 2
), daily AS (
    SELECT n.event_type_name, d.event_date, COALESCE(c.n_event, 0) AS n_event
    FROM names n CROSS JOIN days d
    LEFT JOIN counts c ON c.event_type_name = n.event_type_name AND c.event_date = d.event_date
)
SELECT event_type_name, MIN(event_date) AS first_day, MAX(event_date) AS last_day, COUNT(*) AS n_days,
       COUNT(*) FILTER (WHERE n_event > 0) AS n_nonzero_days,
       COUNT(*) FILTER (WHERE n_event = 0) AS n_zero_days,
       AVG(n_event) AS mean_per_day,
       quantile_cont(n_event, 0.5) AS median_per_day,
       MAX(n_event) AS max_per_day, MIN(n_event) AS min_per_day FROM daily GROUP BY event_type_name
