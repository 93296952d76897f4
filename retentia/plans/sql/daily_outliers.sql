-- Days of 'login' outside the quartiles widened by 1.5 interquartile ranges.
WITH days AS (
    SELECT UNNEST(generate_series(TIMESTAMP '2020-01-01', TIMESTAMP '2023-12-31', INTERVAL 1 DAY)) AS event_date
), daily AS (
    SELECT d.event_date,
           (SELECT COUNT(*) FROM action_log l JOIN action_types t ON t.event_type_id = l.event_type_id
            WHERE t.event_type_name = 'login'
              AND l.event_time >= d.event_date AND l.event_time < d.event_date + INTERVAL 1 DAY) AS n_event
    FROM days d
), q AS (
    SELECT quantile_cont(n_event, 0.25) AS q1, quantile_cont(n_event, 0.75) AS q3
    FROM daily
)
SELECT d.event_date, d.n_event
FROM daily d JOIN q ON TRUE
WHERE d.n_event < q.q1 - 1.5 * (q.q3 - q.q1) OR d.n_event > q.q3 + 1.5 * (q.q3 - q.q1)
