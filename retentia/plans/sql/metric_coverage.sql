-- Per metric in 2020-01-01 00:00 .. 2023-12-31 00:00: accounts, share of active accounts, value ranges.
WITH acc AS (
    SELECT COUNT(DISTINCT account_id) AS n FROM action_log
    WHERE event_time BETWEEN TIMESTAMP '2020-01-01' AND TIMESTAMP '2023-12-31'
)
SELECT n.metric_name,
       COUNT(DISTINCT v.account_id) AS count_with_metric,
       acc.n AS n_account,
       CASE WHEN acc.n = 0 THEN NULL ELSE COUNT(DISTINCT v.account_id)::DOUBLE / acc.n END AS pcnt_with_metric,
       AVG(v.metric_value::DOUBLE) AS avg_value,
       MIN(v.metric_value)::DOUBLE AS min_value,
       MAX(v.metric_value)::DOUBLE AS max_value,
       MIN(v.metric_time) AS earliest_metric,
       MAX(v.metric_time) AS last_metric
FROM metric_values v JOIN metric_names n ON n.metric_name_id = v.metric_name_id CROSS JOIN acc
WHERE v.metric_time BETWEEN TIMESTAMP '2020-01-01' AND TIMESTAMP '2023-12-31'
GROUP BY n.metric_name, acc.n
