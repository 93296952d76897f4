-- Share of each starting month's customers who are active in the months after it; 52 months of 28 days.
WITH months AS (
    SELECT k, TIMESTAMP '2020-01-01' + to_days((28 * k)::INT) AS since, TIMESTAMP '2020-01-01' + to_days((28 * k + 28)::INT) AS until
    FROM range(52) t(k)
), starts AS (
    SELECT account_id, k AS cohort
    FROM (SELECT account_id, MIN(event_time) AS first_event FROM action_log GROUP BY account_id)
    JOIN months ON first_event >= since AND first_event < until
), active AS (
    SELECT DISTINCT account_id, k FROM action_log JOIN months ON event_time >= since AND event_time < until
), sizes AS (
    SELECT cohort, COUNT(*) AS n_customer FROM starts GROUP BY cohort
), counts AS (
    SELECT cohort, k, COUNT(*) AS n FROM starts JOIN active USING (account_id) GROUP BY cohort, k
)
SELECT c.since AS cohort_start, m.k - c.k AS month_number, n_customer, COALESCE(n, 0) AS n_active,
       COALESCE(n, 0) / n_customer AS retention
FROM sizes JOIN months c ON c.k = sizes.cohort JOIN months m ON m.k >= c.k
LEFT JOIN counts ON counts.cohort = c.k AND counts.k = m.k
