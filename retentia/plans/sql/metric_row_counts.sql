-- Stored rows per registered metric.
SELECT n.metric_name, COUNT(*) AS n_value
FROM metric_values v JOIN metric_names n ON n.metric_name_id = v.metric_name_id
GROUP BY n.metric_name
