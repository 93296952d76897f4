-- The first covered metric by name in the period.
SELECT MIN(n.metric_name) AS metric_name
FROM metric_values v JOIN metric_names n ON n.metric_name_id = v.metric_name_id
WHERE v.metric_time BETWEEN TIMESTAMP '2020-01-01' AND TIMESTAMP '2023-12-31'
HAVING COUNT(*) > 0
