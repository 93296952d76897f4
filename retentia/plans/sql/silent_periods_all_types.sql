-- Runs of zero days of every type.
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
), zeros AS (
    SELECT event_type_name, event_date,
           event_date - to_days((ROW_NUMBER() OVER (PARTITION BY event_type_name ORDER BY event_date))::INTEGER) AS grp
    FROM daily WHERE n_event = 0
), runs AS (
    SELECT event_type_name, MIN(event_date) AS first_day, MAX(event_date) AS last_day, COUNT(*) AS n_days
    FROM zeros GROUP BY event_type_name, grp
)
SELECT event_type_name, first_day, last_day, n_days::INTEGER AS n_days,
       CASE WHEN first_day = TIMESTAMP '2020-01-01' AND last_day = TIMESTAMP '2023-12-31' THEN 'whole'
            WHEN first_day = TIMESTAMP '2020-01-01' THEN 'leading'
            WHEN last_day = TIMESTAMP '2023-12-31' THEN 'trailing'
            ELSE 'interior' END AS position
FROM runs
