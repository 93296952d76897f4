-- Runs of zero days in the 'search' series, labelled by position.
WITH days AS (
    SELECT UNNEST(generate_series(TIMESTAMP '2020-01-01', TIMESTAMP '2023-12-31', INTERVAL 1 DAY)) AS event_date
), daily AS (
    SELECT d.event_date,
           (SELECT COUNT(*) FROM action_log l JOIN action_types t ON t.event_type_id = l.event_type_id
            WHERE t.event_type_name = 'search'
              AND l.event_time >= d.event_date AND l.event_time < d.event_date + INTERVAL 1 DAY) AS n_event
    FROM days d
), zeros AS (
    SELECT event_date,
           event_date - to_days((ROW_NUMBER() OVER (ORDER BY event_date))::INTEGER) AS grp
    FROM daily WHERE n_event = 0
), runs AS (
    SELECT MIN(event_date) AS first_day, MAX(event_date) AS last_day, COUNT(*) AS n_days
    FROM zeros GROUP BY grp
)
SELECT first_day, last_day, n_days::INTEGER AS n_days,
       CASE WHEN first_day = TIMESTAMP '2020-01-01' AND last_day = TIMESTAMP '2023-12-31' THEN 'whole'
            WHEN first_day = TIMESTAMP '2020-01-01' THEN 'leading'
            WHEN last_day = TIMESTAMP '2023-12-31' THEN 'trailing'
            ELSE 'interior' END AS position
FROM runs
