-- Survival by 28-day month of the active periods: each month's share comes from the months up to it.
WITH marked AS (
    SELECT account_id, event_time,
           CASE WHEN event_time >= lag(event_time) OVER w + INTERVAL 90 DAY THEN 1 ELSE 0 END AS returns
    FROM action_log WHERE event_time <= TIMESTAMP '2023-12-31'
    WINDOW w AS (PARTITION BY account_id ORDER BY event_time)
), numbered AS (
    SELECT *, SUM(returns) OVER (PARTITION BY account_id ORDER BY event_time RANGE UNBOUNDED PRECEDING) AS period FROM marked
), periods AS (
    SELECT (epoch_us(MAX(event_time)) - epoch_us(MIN(event_time))) // (28 * 86400000000) AS age,
           MAX(event_time) + INTERVAL 90 DAY <= TIMESTAMP '2023-12-31' AS has_ended
    FROM numbered GROUP BY account_id, period
), months AS (
    SELECT month, (SELECT COUNT(*) FROM periods WHERE age >= month) AS n_at_risk,
           (SELECT COUNT(*) FROM periods WHERE age = month AND has_ended) AS n_left
    FROM (SELECT unnest(range((SELECT MAX(age) + 1 FROM periods))) AS month)
)
SELECT month, n_at_risk, n_left,
       (SELECT product(1 - e.n_left / e.n_at_risk) FROM months e WHERE e.month <= months.month) AS survival
FROM months
