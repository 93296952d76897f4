-- Per account, stretches of events less than 90 days apart, and whether they ended by 2023-12-31.
WITH marked AS (
    SELECT account_id, event_time,
           CASE WHEN event_time >= lag(event_time) OVER w + INTERVAL 90 DAY THEN 1 ELSE 0 END AS returns
    FROM action_log WHERE event_time <= TIMESTAMP '2023-12-31'
    WINDOW w AS (PARTITION BY account_id ORDER BY event_time)
), numbered AS (
    SELECT *, SUM(returns) OVER (PARTITION BY account_id ORDER BY event_time RANGE UNBOUNDED PRECEDING) AS period FROM marked
)
SELECT account_id, MIN(event_time) AS first_event, MAX(event_time) AS last_event, COUNT(*) AS n_event,
       MAX(event_time) + INTERVAL 90 DAY <= TIMESTAMP '2023-12-31' AS has_ended
FROM numbered GROUP BY account_id, period
