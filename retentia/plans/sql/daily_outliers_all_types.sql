-- Outlier days of every type, quartiles per type.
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
), q AS (
    SELECT event_type_name, quantile_cont(n_event, 0.25) AS q1, quantile_cont(n_event, 0.75) AS q3
    FROM daily GROUP BY event_type_name
)
SELECT d.event_type_name, d.event_date, d.n_event
FROM daily d JOIN q ON q.event_type_name = d.event_type_name
WHERE d.n_event < q.q1 - 1.5 * (q.q3 - q.q1) OR d.n_event > q.q3 + 1.5 * (q.q3 - q.q1)
