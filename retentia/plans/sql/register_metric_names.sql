-- The metric dictionary after registering count_<type> of the common types by descending rate.
WITH period AS (
    SELECT * FROM action_log WHERE event_time BETWEEN TIMESTAMP '2020-01-01 00:00:00' AND TIMESTAMP '2023-12-31 00:00:00'
), accounts AS (
    SELECT COUNT(DISTINCT account_id) AS n FROM period
), rates AS (
    SELECT t.event_type_name,
           COUNT(*) AS n_event,
           a.n AS n_account,
           COUNT(*)::DOUBLE / a.n AS events_per_account,
           1460::DOUBLE / 28 AS n_months,
           (COUNT(*)::DOUBLE / a.n) / (1460::DOUBLE / 28) AS events_per_account_per_month
    FROM period p
    JOIN action_types t ON t.event_type_id = p.event_type_id
    CROSS JOIN accounts a
    GROUP BY t.event_type_name, a.n
), wanted AS (
    SELECT 'count_' || event_type_name AS name, events_per_account_per_month AS rate
    FROM rates WHERE events_per_account_per_month > 0.05
), fresh AS (
    SELECT name, rate FROM wanted WHERE name NOT IN (SELECT metric_name FROM metric_names)
)
SELECT metric_name_id, metric_name, FALSE AS is_new FROM metric_names
UNION ALL
SELECT (SELECT COALESCE(MAX(metric_name_id), 0) FROM metric_names)
       + ROW_NUMBER() OVER (ORDER BY rate DESC, name), name, TRUE
FROM fresh
