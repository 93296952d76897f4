-- Days with 'login' events whose previous such day is more than one day back.
WITH days AS (
    SELECT UNNEST(generate_series(TIMESTAMP '2020-01-01', TIMESTAMP '2023-12-31', INTERVAL 1 DAY)) AS event_date
), daily AS (
    SELECT d.event_date,
           (SELECT COUNT(*) FROM action_log l JOIN action_types t ON t.event_type_id = l.event_type_id
            WHERE t.event_type_name = 'login'
              AND l.event_time >= d.event_date AND l.event_time < d.event_date + INTERVAL 1 DAY) AS n_event
    FROM days d
), active AS (
    SELECT event_date,
           date_diff('day', LAG(event_date) OVER (ORDER BY event_date), event_date) AS gap_days
    FROM daily WHERE n_event > 0
)
SELECT event_date, gap_days::INTEGER AS gap_days FROM active WHERE gap_days > 1
